"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket bytes component_id count draw key label n_shingles record rest row score spans start"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing :data:`CONFLICTING_COLUMN_NAMES` columns, plus one with a dot in its name."""
    missing_columns = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(lit(name).alias(name) for name in missing_columns))


def prose(rng: random.Random, words: int, letters: str = "aeioukmnrst") -> str:
    """Generate sentences of random words."""
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words)
    )
    return (
        " ".join(
            word + "." * (rng.random() < 0.1) for word in random_words
        ).capitalize()
        + "."
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def shingles(
    text: str | None, width: int = 5, separators: str = string.whitespace
) -> set[tuple]:
    """Return the text's set of word shingles, using a naive reference implementation."""
    words = re.findall(
        f"[^{re.escape(separators)}]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    start_indices = range(max(len(words) - width + 1, 1 if words else 0))
    return {tuple(words[start : start + width]) for start in start_indices}
