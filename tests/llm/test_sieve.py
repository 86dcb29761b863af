"""Tests for duplicate key detection against exact key counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from grantwatch.llm import sieve
from tests.llm.support import make_documents_df
from tests.support import rows


def test_finds_exactly_the_duplicate_key_records_across_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_BATCH_RECORDS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    keys = [
        rng.choice((-1, rng.randrange(900), rng.randrange(900))) for _ in range(900)
    ]

    def extract_records(batch):
        doc_ids = batch["doc_id"].to_numpy()
        return {
            "key": batch["text"].cast(pa.int64()).to_numpy(),
            "doc": doc_ids,
            "twice": np.multiply(doc_ids, 2),
        }

    duplicates_df = sieve.find_duplicate_key_records(
        make_documents_df(session, map(str, keys)),
        extract_records,
        {"twice": "int"},
        len(keys),
    )
    key_counts = Counter(keys)
    assert rows(duplicates_df) == Counter(
        (key, doc_id, 2 * doc_id)
        for doc_id, key in enumerate(keys)
        if key_counts[key] > 1
    )
