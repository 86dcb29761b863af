"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "aa": ("th", "er", "on", "ing", "ea", "st", "wh", "ly"),
    "bb": ("sch", "ü", "ung", "ei", "tz", "ber", "ä", "pf"),
    "cc": ("жи", "ко", "ва", "ны", "ст", "ро", "ле", "ям"),
}

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "results",
    "counts",
    "_salt",
    "first",
    "digest",
    "lot",
    "a.b",
)


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences and lines that mix rarely repeated words with short, frequent ones."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 4))))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 3, 1))[0] for word in words
    ).rstrip()


def replace_every_nth_word(text: str, n: int, marker: str = "edit") -> str:
    """Replace every nth word with ``marker`` followed by the word's index."""
    return " ".join(
        f"{marker}{i}" if i % n == n - 1 else word
        for i, word in enumerate(text.split())
    )


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of three kinds of noise, selected by ``seed``."""
    tokens = generate_prose(seed, num_words).split()
    return (" | ".join(tokens), "!! ".join(tokens).upper(), "### ".join(tokens))[
        seed % 3
    ]


def make_documents_df(spark, texts, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", pairs).coalesce(num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(records) -> bool:
    return all(
        record[name] == name for record, name in product(records, CONFLICTING_COLUMNS)
    )
