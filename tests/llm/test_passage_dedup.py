"""Tests for passage deduplication, checked against brute-force enumeration of word n-grams."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from grantwatch.llm import passage_dedup
from grantwatch.llm.arrays import Ragged, sizes_to_offsets
from grantwatch.llm.passage_dedup import (
    PassageDedupConfig,
    build_compact_windows,
    remove_repeated_passages,
    find_similar_passages,
    select_filter_tokens,
)
from grantwatch.workspace import get_shared_dir
from tests.llm.support import (
    make_documents_df,
    replace_every_nth_word,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=4), st.integers(1, 8)
)
def test_each_long_enough_range_maps_to_one_window_with_its_min_hash(rows, min_length):
    values = np.array([value for row in rows for value in row], np.uint64) << 32
    hashes = Ragged(values, sizes_to_offsets([len(row) for row in rows]))
    left, centre, right = build_compact_windows(hashes, min_length)
    for row_start, row_end in zip(hashes.offsets, hashes.offsets[1:]):
        for start in range(row_start, row_end):
            for end in range(start + min_length, row_end + 1):
                (min_index,) = centre[
                    (left <= start)
                    & (start <= centre)
                    & (centre < end)
                    & (end <= right)
                ]
                assert values[min_index] == values[start:end].min()


@settings(deadline=None)
@given(st.sets(st.integers(0, 79), max_size=19))
def test_verification_covers_all_ranges_meeting_similarity_threshold(edited_indices):
    source_tokens = np.arange(80)
    doc_tokens = np.where(
        np.isin(source_tokens, list(edited_indices)), source_tokens + 100, source_tokens
    )
    expected = set()
    for first, last in combinations(sorted(set(range(80)) - edited_indices), 2):
        span = set(range(first, last + 1))
        if len(span) >= 20 and 5 * len(span - edited_indices) >= 4 * (
            len(span) + len(span & edited_indices)
        ):
            expected |= span
    passages = find_similar_passages(
        doc_tokens, source_tokens, PassageDedupConfig(min_words=24)
    )
    assert {
        token for start, end, _ in passages for token in range(start, end)
    } == expected


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 79), max_size=19),
    st.sets(st.integers(0, 83)),
    st.integers(0, 999),
)
def test_source_matching_remaining_words_shares_a_filter_token(
    edited_indices, remaining_indices, seed
):
    source_tokens = np.arange(80)
    config = PassageDedupConfig(min_words=24)
    shared_mask = ~np.isin(source_tokens, list(edited_indices))
    remaining_mask = np.isin(np.arange(84), list(remaining_indices))
    doc_frequencies = shared_mask + np.random.default_rng(seed).choice(
        [0, 0, 3, 500], 80
    )
    passages = find_similar_passages(
        np.where(shared_mask, source_tokens, source_tokens + 100), source_tokens, config
    )
    if any(remaining_mask[start : end + 4].any() for start, end, _ in passages):
        assert (
            select_filter_tokens(doc_frequencies, remaining_mask, config) & shared_mask
        ).any()


def test_filter_skips_frequent_tokens_too_sparse_to_form_a_passage():
    doc_frequencies = np.where(np.arange(200) % 20 < 16, 5000, 2)
    filter_mask = select_filter_tokens(
        doc_frequencies, np.ones(204, bool), PassageDedupConfig()
    )
    assert set(doc_frequencies[filter_mask]) == {2}


def get_removed_word_indices(record):
    return {i for passage in record.passages for i in range(passage.start, passage.end)}


def shingle_set(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def assert_complete_and_sound(records, min_words):
    """Assert that exact repeats of passages from earlier documents are removed, and each removal resembles its source."""
    words_by_doc = {record.doc_id: (record.text or "").split() for record in records}
    seen_hashes = set()
    for record in sorted(records, key=lambda record: record.doc_id):
        doc_words = words_by_doc[record.doc_id]
        ngram_hashes = [
            hash(tuple(doc_words[i : i + min_words]))
            for i in range(len(doc_words) - min_words + 1)
        ]
        removed_indices = get_removed_word_indices(record)
        assert {
            i + offset
            for i, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
            for offset in range(min_words)
        } <= removed_indices
        assert record.kept_text.split() == [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]
        assert (record.n_words, record.n_removed_words) == (
            len(doc_words),
            len(removed_indices),
        )
        for start, end, source_id, similarity in record.passages:
            passage_shingles, source_words = (
                shingle_set(doc_words[start:end]),
                words_by_doc[source_id],
            )
            source_windows = (
                shingle_set(source_words[i : i + end - start])
                for i in range(len(source_words) - min_words + 1)
            )
            assert source_id < record.doc_id and similarity >= 0.8
            assert any(
                len(passage_shingles & window)
                >= similarity * len(passage_shingles) - 1e-9
                for window in source_windows
            )
        seen_hashes.update(ngram_hashes)
    source_ids = {
        passage.source_id for record in records for passage in record.passages
    }
    assert all(
        record.shares_passage == (bool(record.passages) or record.doc_id in source_ids)
        for record in records
    )


def test_removes_only_later_occurrences_of_passages(spark):
    passage = generate_prose(1, 150).split()
    long_text = generate_prose(2, 20_000)

    def wrap_in_prose(seed, text):
        return f"{generate_prose(seed, 70)} open{seed} {text} close{seed} {generate_prose(-seed - 500, 70)}"

    texts = [
        wrap_in_prose(10, " ".join(passage)),
        wrap_in_prose(11, " ".join(passage[:50])),
        wrap_in_prose(12, " ".join(passage[60:109])),
        wrap_in_prose(13, replace_every_nth_word(" ".join(passage), 49)),
        *(
            None,
            "",
            "short",
            "short",
            generate_prose(3, 60) + " " + generate_prose(3, 60),
            "la " * 300,
            "la " * 70,
        ),
        *(long_text, " ".join(long_text.split()[-55:])),
        *[generate_prose(4, 60)] * 10,
    ]
    records = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, texts))
    ).collect()
    assert_complete_and_sound(records, 50)
    removed_counts = [
        record.n_removed_words
        for record in sorted(records, key=lambda record: record.doc_id)
    ]
    assert removed_counts[:3] == [0, 50, 0] and removed_counts[3] >= 140
    assert removed_counts[4:] == [0, 0, 0, 0, 0, 0, 70, 0, 55, 0, *[60] * 9]
    assert preserves_conflicting_columns(records)


def test_finds_repeats_whose_fragments_appear_separately_in_earlier_docs(
    spark_as_if_huge,
):
    rng = random.Random(2)
    phrases = [generate_prose(seed, 7) for seed in range(6)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(2, 9))) for _ in range(160)]
    records = remove_repeated_passages(
        make_documents_df(spark_as_if_huge, texts), PassageDedupConfig(min_words=24)
    ).collect()
    assert 20 < sum(bool(record.passages) for record in records) < 80
    assert_complete_and_sound(records, 24)


def find_near_duplicate_words(text, earlier_texts):
    """Return the word indices of 50-word windows with Jaccard similarity >= 0.8 to any window in an earlier text."""

    def shingle_windows(words):
        return [shingle_set(words[i : i + 50]) for i in range(len(words) - 49)]

    earlier_windows = [
        window
        for earlier_text in earlier_texts
        for window in shingle_windows(earlier_text.split())
    ]
    match_flags = (
        any(
            5 * len(window & other) >= 4 * len(window | other)
            for other in earlier_windows
        )
        for window in shingle_windows(text.split())
    )
    return {
        i + offset
        for i, is_similar in enumerate(match_flags)
        if is_similar
        for offset in range(50)
    }


def test_finds_near_duplicate_source_despite_earlier_partial_matches(any_spark):
    texts, expected = [], {}
    for seed, fragment_copies in enumerate([1, 3, 10] * 10):
        passage = generate_prose(seed, 70).split()
        first_doc_id = len(texts)
        for fragment in [passage[:40], passage[30:]] * fragment_copies + [passage]:
            texts.append(
                " ".join(
                    [
                        generate_prose(1000 + len(texts), 60),
                        *fragment,
                        generate_prose(5000 + len(texts), 60),
                    ]
                )
            )
        near_duplicate = replace_every_nth_word(" ".join(passage), 36)
        expected[len(texts)] = find_near_duplicate_words(
            near_duplicate, texts[first_doc_id:]
        )
        texts.append(near_duplicate)
    records = remove_repeated_passages(make_documents_df(any_spark, texts)).collect()
    removed_by_doc = {
        record.doc_id: get_removed_word_indices(record) for record in records
    }
    assert all(len(indices) == 70 for indices in expected.values())
    assert sum(
        removed_by_doc[doc_id] == indices for doc_id, indices in expected.items()
    ) == len(expected)
    assert_complete_and_sound(records, 50)


def test_multi_pass_search_finds_near_duplicates_and_leaves_no_shingles_on_disk(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(passage_dedup, "_TOKEN_ROW_BYTES", 2)
    passage = generate_prose(2, 70).split()
    fragments = [passage[:40], passage[30:]] * 10 + [passage]
    texts = [
        " ".join(
            [generate_prose(1012 + i, 60), *fragment, generate_prose(5012 + i, 60)]
        )
        for i, fragment in enumerate(fragments)
    ]
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    records = remove_repeated_passages(
        make_documents_df(
            spark, [*texts, replace_every_nth_word(" ".join(passage), 36)]
        )
    ).collect()
    assert {
        record.doc_id: record.n_removed_words for record in records if record.passages
    } == {len(texts): 70}
    files = [
        file
        for table_dir in set(shared_dir.iterdir()) - existing_paths
        for file in table_dir.rglob("*.parquet")
    ]
    assert not {name for file in files for name in pq.read_schema(file).names} & {
        "text",
        "tokens",
        "other",
        "key",
    }


def test_identical_rows_are_not_repeats_and_null_ids_sort_last(spark):
    text = generate_prose(1, 60)
    records = remove_repeated_passages(
        make_documents_df(spark, [(None, text + " more"), (4, text), (4, text)])
    ).collect()
    assert sorted((record.n_removed_words, record.doc_id) for record in records) == [
        (0, 4),
        (0, 4),
        (60, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
