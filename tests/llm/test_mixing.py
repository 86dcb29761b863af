"""Tests for data mixing: per-source targets and row replication."""

from collections import Counter

import pytest

from grantwatch.llm.mixing import (
    replicate_rows,
    weight_by_name,
    plan_mix,
    weight_round_robin,
)
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support import make_df, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, doc_counts):
    """Build a corpus with the given number of two-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources)],
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(any_spark):
    docs_df = make_corpus(
        any_spark, {"B": 10, "a": 550, "z": 2000, "é": 40, None: 1400}
    )
    plan_df = plan_mix(docs_df, weight_round_robin((5, 2, 1)), share=1.25)
    records = plan_df.collect()
    sampled_sizes = Counter()
    targets = {"B": 60, "a": 3300, "é": 240, "z": 6400 / 3, None: 2 * 6400 / 3}
    assert {record.source: record.target for record in records} == pytest.approx(
        targets
    )
    for record in records:
        assert record.rate - 1 < record.copies < record.rate + 1
        sampled_sizes[record.source] += record.size * record.copies
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert rows(replicate_rows(plan_df), "doc_id", "copy") == Counter(
        (r.doc_id, n) for r in records for n in range(r.copies)
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 100, "b": 100, "unnamed": 10})
    weights = weight_by_name({"a": 3, "b": 1})
    plan = rows(plan_mix(docs_df, weights), "doc_id", "source", "copies")
    assert plan == rows(
        plan_mix(docs_df.repartition(5), weights), "doc_id", "source", "copies"
    )
    assert plan != rows(
        plan_mix(docs_df, weights, seed=1), "doc_id", "source", "copies"
    )
    assert {copies for _, source, copies in plan if source == "unnamed"} == {0}


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x\xa0y z", ""),
        (None, "x\xa0y z", ""),
        (3, "w " * 99_996, None),
    ]
    records = plan_mix(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows)),
        weight_round_robin((1,)),
    ).collect()
    actual = Counter(
        (record.size, record.source_size, record.target) for record in records
    )
    assert actual == {
        (0, 0, 0): 2,
        (2, 4, 12): 2,
        (99_996, 99_996, 99_988): 1,
    } and preserves_conflicting_columns(records)


def test_empty_input_returns_no_rows(spark):
    assert (
        replicate_rows(
            plan_mix(make_corpus(spark, {}), weight_round_robin((1,)))
        ).collect()
        == []
    )
