"""Tests for substring deduplication against a brute-force sliding window count."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantwatch.llm import sorted_runs
from grantwatch.llm.sorted_runs import front_encode, front_decode, merge_runs
from grantwatch.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)


def as_run(strings):
    prefix_lengths, suffixes = front_encode(strings)
    return front_decode(prefix_lengths, map(len, strings), suffixes, strings)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from(b"\0a\xff"), max_size=6).map(bytes)).map(
            sorted
        ),
        max_size=9,
    )
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    merged = list(merge_runs([as_run(run) for run in runs]))
    expected = sorted(string for run in runs for string in run)
    assert merged == [
        (len(commonprefix(pair)), pair[1], pair[1])
        for pair in pairwise([b"", *expected])
    ]


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    runs = [
        list(
            as_run(
                [b"x" * 100 + bytes([last_byte]) for last_byte in range(start, 64, 8)]
            )
        )
        for start in range(8)
    ]
    skipped_lengths = []
    original_common_prefix = sorted_runs.common_prefix
    monkeypatch.setattr(
        sorted_runs,
        "common_prefix",
        lambda *args: skipped_lengths.append(args[2]) or original_common_prefix(*args),
    )
    assert len(list(merge_runs([iter(run) for run in runs]))) == 64
    assert sum(length < 100 for length in skipped_lengths) == len(runs) - 1


def assert_equal_to_brute_force(records, width):
    texts = [(record.text or "").encode() for record in records]
    window_counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for record, text in zip(records, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[hash(text[start : start + width])] > 1:
                removal_mask[start : start + width] = b"\1" * width
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        assert [tuple(span) for span in record.spans] == [
            (run[0], run[-1] + 1) for run in removed_runs
        ], record.doc_id
        assert record.kept_bytes == bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def test_handles_edge_cases_and_repeats_at_length_threshold(spark):
    passage = generate_prose(1, 80)
    long_text = generate_prose(2, 85_000)
    docs = make_documents_df(
        spark,
        [
            *(None, "", "short", "short"),
            *(
                f"A{passage[:200]}B",
                f"C{passage[:200]}D",
                f"E{passage[201:400]}F",
                f"G{passage[201:400]}H",
            ),
            *(
                "y" * 200,
                "z" * 201,
                "ab" * 3000,
                generate_prose(3, 60) + " between " + generate_prose(3, 60),
            ),
            *(generate_prose(4, 50, "cc") + "ж", generate_prose(4, 50, "cc") + "з"),
            *(
                long_text,
                long_text[2**19 - 100 : 2**19 + 100],
                long_text[2**19 - 1000 : 2**19 - 300],
            ),
            *[(100, generate_prose(5, 60))] * 2,
            *(
                (101, generate_prose(6, 60)),
                (101, generate_prose(7, 60)),
                (None, generate_prose(8, 60)),
                (None, generate_prose(7, 61)),
            ),
            *[generate_prose(9, 60)] * 20,
        ],
    )
    records = remove_repeated_substrings(with_conflicting_columns(docs)).collect()
    assert len(records) == docs.count() and preserves_conflicting_columns(records)
    assert_equal_to_brute_force(records, 200)
    deduplicated_texts = {record.doc_id: record.kept_text for record in records}
    assert [deduplicated_texts[doc_id] for doc_id in (0, 2, 4, 8, 9, 12, 100)] == [
        "",
        "short",
        "AB",
        "y" * 200,
        "",
        "",
        "",
    ]


@pytest.mark.parametrize(("width", "bucket_suffixes"), [(17, 2**15), (16, 25)])
def test_random_texts_match_brute_force_with_and_without_hot_keys(
    spark_as_if_huge, width, bucket_suffixes
):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(120)]
    records = remove_repeated_substrings(
        make_documents_df(spark_as_if_huge, texts), width, bucket_suffixes
    ).collect()
    assert any(record.spans for record in records) and any(
        len(record.kept_bytes) > width for record in records
    )
    assert_equal_to_brute_force(records, width)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
