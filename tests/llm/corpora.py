"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally or that need quoting.
CLASHING_NAMES = [
    "key",
    "_key",
    "count",
    "n",
    "row",
    "node",
    "words",
    "windows",
    "text_hash",
    "start",
    "range",
    "a.b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id bigint, text string").repartition(num_partitions)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[lit(f"my {name}").alias(name) for name in (*CLASHING_NAMES, *extra_names)],
    )


def words_of(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences with ``num_words`` words in total, nearly all of them distinct."""
    words = random_words(rng, num_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, unusual characters, a very long text, and duplicate IDs, texts or both."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "ONE \n"),
        (6, "Ünï çode İ 漢字 🙂 nul\x00byte \x1c \x85 <|endoftext|> it's  3.14"),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, duplicate_text),
        (9, random_text(rng, 70)),
        (9, random_text(rng, 90)),
        (None, random_text(rng, 60)),
        (None, random_text(rng, 65)),
        (None, None),
        (-(2**63), random_text(rng, 55)),
        (2**63 - 1, random_text(rng, 60_000)),
    ]


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as plain tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
