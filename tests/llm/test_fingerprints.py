"""Tests for syncmer fingerprints: anchor selection and similarity scores."""

import pytest
from pyspark.sql.functions import col

from grantwatch.llm.fingerprints import (
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
    compute_anchor_shifts,
    with_fingerprints,
)
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

POSITION_MASK = 2**30 - 1


def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark):
    k, s, words = 7, 2, [f"w{i}" for i in range(300)]
    smers_df = make_df(
        spark,
        "part array<string>",
        [(words[i : i + s],) for i in range(len(words) - s + 1)],
    )
    smer_hashes = [
        row[0]
        for row in smers_df.selectExpr(
            "xxhash64(transform(part, word -> xxhash64(word)))"
        ).collect()
    ]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    anchors = (
        with_fingerprints(make_documents_df(spark, [" ".join(words)]), k, s)
        .first()
        .anchors
    )
    starts = sorted((anchor & POSITION_MASK) - (k - 1) for anchor in anchors)
    assert [start for start in starts if 0 <= start < len(windows)] == expected
    assert (
        max(next_start - start for start, next_start in zip(starts, starts[1:]))
        <= k - s
    )


def test_similarity_reflects_overlap_regardless_of_position(spark):
    text = generate_prose(1, 400)
    other_text = generate_prose(2, 100)
    ideographs = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(400))
    pairs = [
        (text, text),
        (None, " "),
        (text, f"{other_text} {text}"),
        (text, " ".join(text.split()[:300] + other_text.split())),
        (ideographs, ideographs[100:]),
        (text, other_text),
        (text, None),
        ("one", "two"),
    ]
    anchors_df = make_df(spark, "a string, b string", pairs).select(
        *(fingerprint(col(name)).alias(name) for name in "ab")
    )
    results = anchors_df.select(
        fingerprint_similarity(anchors_df.a, anchors_df.b),
        compute_anchor_shifts(anchors_df.a, anchors_df.b),
    ).collect()
    assert [row[0] for row in results] == pytest.approx(
        [1, 1, 0.8, 0.6, 0.75, 0, 0, 0], abs=0.08
    )
    assert set(results[2][1]) == {100}


def test_fingerprints_edge_case_rows_without_python_udfs(spark, capsys):
    texts = [
        None,
        "",
        "one",
        (None, "twin row"),
        (None, "twin row"),
        "la " * 5000,
        "x" * 50_000,
        generate_prose(1, 30_000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    result_df = with_fingerprints(docs_df).withColumn(
        "shown", format_fingerprint(col("anchors"))
    )
    records = result_df.collect()
    assert [record.shown for record in records[:2]] == ["", ""] and all(
        record.shown for record in records[2:]
    )
    assert (
        records[3] == records[4]
        and len(records[5].anchors) < 20
        and preserves_conflicting_columns(records)
    )
    assert len(records[-1].anchors) == pytest.approx(30_000 * 2 / 7, rel=0.05)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
