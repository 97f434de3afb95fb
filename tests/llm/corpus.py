"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba co di fu ge ha ki lo mu ne pa ré si tü vo wa".split()
_STOP_WORDS = "a and in is it of on the to".split()


def words(num_words: int, seed: int) -> list[str]:
    """Generate prose-like random words that are unlikely to contain repeated n-grams."""
    rng = random.Random(seed)
    return [
        rng.choice(_STOP_WORDS) if i % 3 == 1 else "".join(rng.choices(_SYLLABLES, k=4))
        for i in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a single line of ``num_words`` words."""
    return " ".join(words(num_words, seed))


def lines(num_lines: int, seed: int) -> list[str]:
    """Generate distinct lines of eight words each."""
    return [generate_text(8, seed * 1_000_003 + i) for i in range(num_lines)]


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, each set to its name as a literal."""
    return df.withColumns({name: F.lit(name) for name in names})


def by_id(df: DataFrame, column: str) -> dict:
    """Collect ``column`` into a dict keyed by the first column."""
    table = df.toArrow()
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
