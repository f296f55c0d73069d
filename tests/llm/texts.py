"""Synthetic documents and reference text-processing helpers for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import DOCUMENTS
from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest held_out host kept key leaks length offset path rank row row_id score spans start text_id verdict words"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be ché do er fa gi ho in ju ka lo mü ne or pa ri so tu ve".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


# Covers nulls in every column, empty and very long texts, duplicate rows, one ID with two texts, and unusual whitespace.
EDGE_CASE_DOCS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c", "en", None, 6),
    (4, "one", None, "a", 3),
    (5, generate_text(1, 60_000), "en", "a", None),
    (6, generate_text(2, 80), "en", "b", 1),
    (6, generate_text(2, 80), "en", "b", 1),
    (6, generate_text(3, 80), "de", "b", 1),
    (None, generate_text(2, 80), "en", "b", 1),
    (None, generate_text(4, 40), "en", "", 1),
    (
        -(2**63),
        "Ünï\u00a0code \u2003 😀 猫\x1cx\x85 \x00 K İ <|endoftext|> it's  two\n\n"
        + generate_text(5, 30),
        "fr",
        "c",
        1,
    ),
    (2**63 - 1, "x" * 20_000 + " " + "ha " * 400, "en", "c", 1),
    (7, "ONE", "en", "a", 3),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a `documents` DataFrame, padding short rows with nulls and adding columns with conflicting names."""
    return with_conflicting_columns(
        create_df(
            spark, DOCUMENTS.schema, [(*row, None, None, None)[:5] for row in rows]
        )
    )
