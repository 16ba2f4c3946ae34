"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

SECTION_TURNS = 256

_CHARS_PER_BATCH = 1 << 21
_ROW_OVERHEAD_CHARS = 32

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class ChatTemplate(NamedTuple):
    """Formats each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Control tokens within a text are escaped by inserting a backslash after their first character,
    even if backslashes are already present there. This prevents text from opening or closing a
    turn, leaves all other text unchanged, and is reversed by removing one backslash. Roles are
    percent-encoded. Both control tokens must start with the same punctuation character, which must
    not appear again in either token.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_role: str = "assistant"

    def _control(self, backslash: str) -> str:
        suffix_pattern = f"{re.escape(self.start[1:])}|{re.escape(self.end[1:])}"
        return rf"({re.escape(self.start[0])}){backslash}(?=\\*(?:{suffix_pattern}))"

    def escape(self, text: str) -> str:
        """Escape all control tokens in the text."""
        return re.sub(self._control(""), r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(self._control(r"\\"), r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the code point spans of the ``learned_role`` texts."""
        rendered_turns, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.start}{quote(role, safe='')}\n"
            body = self.escape(text)
            if role == self.learned_role:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(f"{header}{body}{self.end}\n")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), loss_spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into ``(role, text)`` pairs."""
        for turn in formatted.split(f"{self.end}\n")[:-1]:
            role, _, body = turn.removeprefix(self.start).partition("\n")
            yield unquote(role), self.unescape(body)

    def check(self) -> None:
        """Raise ``ValueError`` if a control token cannot be safely escaped in roles and texts."""
        prefix = self.start[:1]
        is_reserved = prefix not in "\\%\n" and quote(prefix, safe="") != prefix
        for token in (self.start, self.end):
            if not is_reserved or token.rfind(prefix) != 0 or token[1:2] in "\\":
                raise ValueError(f"{token!r} cannot be escaped reversibly.")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = SECTION_TURNS,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render ``conv_id, turn, step, role, text`` as ``conv_id, section, part, formatted, loss_spans``.

    A typical conversation produces one row. A very large one produces several, to be concatenated
    in section and part order. Turn numbers are bucketed into sections of ``section_turns``, which
    can be processed by different tasks, and a section is split after each turn that brings the
    current part to ``part_chars``. The parts of a section are contiguous within one partition, so
    downstream steps can read them without another shuffle.

    Turns are ordered by ``turn``, nulls last, then by ``step``, role and text. A null role or text
    becomes an empty string, duplicate rows are preserved, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    template.check()

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for section_key, section_rows in groupby(rows, key=lambda row: row[:2]):
            messages = (row[2:] for row in section_rows)
            for part_index, part in enumerate(
                _batch_rows(messages, part_chars, lambda turn: len(turn[1]))
            ):
                yield *section_key, part_index, *template.render(part)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(
            render_parts(batches), _CHARS_PER_BATCH, lambda row: len(row[3])
        ):
            yield pa.record_batch(list(zip(*rows)), _FORMATTED_SCHEMA)

    def clean_string(column: str) -> Column:
        return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(
            column
        )

    section = coalesce(floor(col("turn") / section_turns), lit(2**63 - 1)).alias(
        "section"
    )
    return (
        turns.select(
            col("conv_id").cast("long"),
            section,
            "turn",
            "step",
            clean_string("role"),
            clean_string("text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "step", "role", "text")
        .drop("turn", "step")
        .mapInArrow(render_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _batch_rows(
    rows: Iterable[tuple], char_limit: int, count_chars: Callable[[tuple], int]
) -> Iterator[list[tuple]]:
    """Batch rows, flushing on reaching ``char_limit``. Per-row overhead makes empty texts count."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += count_chars(row) + _ROW_OVERHEAD_CHARS
        if batch_chars >= char_limit:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
