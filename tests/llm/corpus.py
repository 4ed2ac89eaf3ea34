"""Small synthetic test corpora, including deliberately corrupted low-quality text."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne ra tu ve zo shi bel don far gé hü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "two  words",
    "ÀÉ \u212a İ non\u00a0breaking\u2003space \x1c \x85 \x00 😀 日本語のテキスト",
    "a a a a a a a a",
    "same line\n\nsame line\n \nsame line\r\nsame line\n ",
    "#*$%&|<> x" * 3,
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, length: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def junk(rng: random.Random, length: int) -> str:
    corrupt_word = rng.choice(
        [lambda word: word.upper() + "!!", lambda word: word + "###"]
    )
    return " ".join(map(corrupt_word, split_words(prose(rng, length))))


def make_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    """Return texts and binary quality labels. Every fourth text is low quality and labelled 0."""
    rng = random.Random(1)
    labels = [int(index % 4 > 0) for index in range(count)]
    return [
        (prose if label else junk)(rng, rng.randint(60, 200)) for label in labels
    ], labels


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
