"""Normalize prompt, instruction and message records with different layouts into canonical turns.

A record's *fingerprint* is a hash of its field paths, such as ``messages[].role``. Records with
the same fingerprint share a schema, so layout matching is cached per fingerprint. Layouts are
declarative: supporting a new source only requires adding a :class:`Layout`.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, posexplode, to_json
from pyspark.sql.types import MapType, StructType

_FINGERPRINT_CACHE_SIZE = 10_000

_CONVERSION_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


class Field(NamedTuple):
    """Maps the non-null fields at ``paths`` to a single turn with a fixed ``role``.

    Non-empty values are joined with a blank line. No turn is emitted if all fields are null.
    """

    role: str
    paths: tuple[str, ...]


class Messages(NamedTuple):
    """Maps each object at ``path`` to a turn; ``role`` and ``text`` are paths relative to it.

    The first ``text`` path with a value is used. ``roles`` maps source roles to canonical ones.
    """

    path: str
    role: str
    text: tuple[str, ...]
    roles: Mapping[str, str] = {}


class Layout(NamedTuple):
    """Matches records with all paths in ``requires``; ``parts`` defines their turns, in order."""

    name: str
    requires: tuple[str, ...]
    parts: tuple[Field | Messages, ...]


_SYSTEM_FIELD = Field("system", ("system", "system_prompt"))

# Common layouts of public instruction and chat datasets, in order of precedence.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_FIELD, Messages("messages[]", "role", ("content", "content[].text"))),
    ),
    Layout(
        "conversations",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_FIELD,
            Messages(
                "conversations[]",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_FIELD,
            Field("user", ("instruction", "input", "context")),
            Field("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_FIELD,
            Field("user", ("prompt",)),
            Field("assistant", ("completion", "response")),
        ),
    ),
    Layout(
        "question",
        ("question",),
        (
            _SYSTEM_FIELD,
            Field("user", ("question",)),
            Field("assistant", ("answer", "response")),
        ),
    ),
    Layout("turn", ("role",), (Messages("", "role", ("text", "content")),)),
)


def convert_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert ``conv_id, turn, record`` rows to ``conv_id, turn, fingerprint, layout, turns``.

    ``record`` is a JSON string, struct or map containing all or part of a conversation, and
    ``turn`` orders the records within a conversation. A record from a merged schema can match
    several layouts; the first one whose required fields are non-null is used.

    A null role or text within a message becomes an empty string. Unmatched records get a null
    layout and no turns; null or invalid JSON records also get a null fingerprint. Each input row,
    including duplicates, produces one output row. Other columns are ignored, and empty input
    produces an empty result.
    """

    def convert_record(
        text: str | None, layout_cache: dict[str, list[Layout]]
    ) -> tuple:
        try:
            record = json.loads(text or "")
            paths = set(field_paths(record))
        except (ValueError, RecursionError):
            return None, None, []
        schema_hash = fingerprint(paths)
        if schema_hash not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[schema_hash] = [
                candidate for candidate in layouts if paths >= set(candidate.requires)
            ]
        if not layout_cache[schema_hash]:
            return schema_hash, None, []
        layout = _select_layout(record, layout_cache[schema_hash])
        return schema_hash, layout.name, list(_extract_turns(record, layout))

    @arrow_udf(
        "fingerprint string, layout string, turns array<struct<role string, text string>>"
    )
    def convert_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, list[Layout]] = {}
        for batch in batches:
            yield pa.array(
                [convert_record(text, layout_cache) for text in batch.to_pylist()],
                _CONVERSION_TYPE,
            )

    is_nested = isinstance(
        records.select("record").schema[0].dataType, StructType | MapType
    )
    json_col = to_json("record") if is_nested else col("record").cast("string")
    # Spark would inline a deterministic UDF into any filter on its result and parse records twice.
    result_col = convert_udf.asNondeterministic()(make_valid_utf8(json_col)).alias(
        "result"
    )
    converted_df = records.select(
        col("conv_id").cast("long"), col("turn").cast("long"), result_col
    )
    return converted_df.select("conv_id", "turn", "result.*")


def canonical_turns(converted_df: DataFrame) -> DataFrame:
    """Explode turns into ``conv_id, turn, step, role, text``; ``step`` is the index in the record."""
    exploded_df = converted_df.select(
        "conv_id", "turn", posexplode("turns").alias("step", "said")
    )
    return exploded_df.select("conv_id", "turn", "step", "said.role", "said.text")


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Recursively yield the path of every field, using ``[]`` for list elements."""
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from field_paths(child, f"{path}[]")


def fingerprint(paths: set[str]) -> str:
    """Hash a record's field paths. The result is independent of field values and order."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _values_at(value: object, path: str) -> list[object]:
    nodes = [value]
    for name in filter(None, path.split(".")):
        nodes = [
            node.get(name.removesuffix("[]"))
            for node in nodes
            if isinstance(node, dict)
        ]
        if name.endswith("[]"):
            nodes = [
                child for node in nodes if isinstance(node, list) for child in node
            ]
    return nodes


def _texts_at(value: object, path: str) -> list[str]:
    """Return the scalars at ``path`` as strings.

    Numbers and booleans are JSON-encoded, and unpaired surrogates become ``?``.
    """
    return [
        (
            item.encode(errors="replace").decode()
            if isinstance(item, str)
            else json.dumps(item)
        )
        for item in _values_at(value, path)
        if isinstance(item, str | int | float)
    ]


def _select_layout(record: object, candidates: Sequence[Layout]) -> Layout:
    if len(candidates) > 1:
        for layout in candidates:
            values_per_path = (_values_at(record, path) for path in layout.requires)
            if all(
                any(value is not None for value in values) for values in values_per_path
            ):
                return layout
    return candidates[0]


def _extract_turns(record: object, layout: Layout) -> Iterator[tuple[str, str]]:
    for part in layout.parts:
        if isinstance(part, Field):
            if texts := [
                text for path in part.paths for text in _texts_at(record, path)
            ]:
                yield part.role, "\n\n".join(filter(None, texts))
            continue
        for message in _values_at(record, part.path):
            role = "".join(_texts_at(message, part.role))
            texts = next(
                filter(None, (_texts_at(message, path) for path in part.text)), []
            )
            yield part.roles.get(role, role), "".join(texts)
