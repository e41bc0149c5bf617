"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ba",
    "ne",
    "ki",
    "lo",
    "tu",
    "ré",
    "sch",
    "ß",
    "an",
    "or",
    "mi",
    "ve",
    "語",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "🙂" * 40,
    "-" * 3000,
    "a\x00b " * 30,
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def generate_toxic_prose(rng: random.Random, count: int) -> str:
    """Generate prose containing a few variants of a synthetic toxic word."""
    all_words = words(rng, count) + [f"grumx{suffix}" for suffix in words(rng, 3)]
    return " ".join(rng.sample(all_words, len(all_words)))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs escaping."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "odd.name`"))
    )
