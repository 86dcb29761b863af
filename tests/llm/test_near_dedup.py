"""Tests for near-duplicate classes, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from grantwatch.llm.arrays import Ragged, sizes_to_offsets, splitmix64
from grantwatch.llm.darts import EMPTY, compute_signatures
from grantwatch.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from tests.llm.support import (
    make_documents_df,
    replace_every_nth_word,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_class_ids(texts):
    def count_shingles(words):
        return Counter(
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        )

    shingle_counts, class_ids = [
        count_shingles((text or "").lower().split()) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        is_similar = (
            shingle_counts[a]
            and 5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        )
        if is_similar or (texts[a] or "") == (texts[b] or ""):
            merged_ids = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                merged_ids[0] if class_id in merged_ids else class_id
                for class_id in class_ids
            ]
    return class_ids


def compute_class_ids(spark, texts, config=NearDedupConfig()):
    return [
        row.class_id
        for row in sorted(
            assign_near_duplicate_classes(
                make_documents_df(spark, texts), config
            ).collect()
        )
    ]


@pytest.mark.parametrize("elements", [1, 7, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).uniform(0, 3, (2, elements))
    sets = Ragged(
        np.tile(splitmix64(np.arange(elements, dtype=np.uint64)), 2),
        sizes_to_offsets([elements, 0, elements]),
    )
    first, empty, second = compute_signatures(sets, weights.ravel(), 4000)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )
    assert (empty == EMPTY).all() and (first != EMPTY).all()


def test_classes_are_connected_components_of_similar_pairs(spark):
    base_text = generate_prose(1, 300)
    chain_words = generate_prose(2, 400).split()
    texts = [
        *(
            None,
            "",
            " ",
            "One",
            "one",
            "two words",
            base_text,
            base_text.upper(),
            replace_every_nth_word(base_text, 60),
            replace_every_nth_word(base_text, 20),
        ),
        *(" ".join(chain_words[start : start + 200]) for start in (60, 0, 40, 20, 200)),
        *(" ".join(chain_words[:length]) for length in (12, 14)),
        *("la " * 100, "la " * 90, "la " * 20),
        *(
            generate_prose(3, 30_000),
            replace_every_nth_word(generate_prose(3, 30_000), 100),
        ),
        *[replace_every_nth_word(base_text, 70, f"mark{i % 15}") for i in range(30)],
        *(generate_prose(seed, 80) for seed in range(10, 30)),
    ]
    assert compute_class_ids(spark, texts) == brute_force_class_ids(texts)


def test_finds_similar_pairs_when_bucket_centres_have_no_matches(spark_as_if_huge):
    rng = random.Random(1)
    template = generate_prose(1, 100)
    suffixes = [generate_prose(seed, 32) for seed in range(2, 14)]
    texts = [
        template,
        *(f"{template} {rng.choice(suffixes)} last{i}" for i in range(24)),
    ]
    expected = brute_force_class_ids(texts)
    assert 5 < len(set(expected)) < 15 and expected.count(0) == 1
    assert (
        compute_class_ids(
            spark_as_if_huge, texts, NearDedupConfig(bands=3, band_size=1)
        )
        == expected
    )


def test_keeps_one_row_per_class_with_duplicate_or_null_ids(spark):
    texts = [generate_prose(seed, 60) for seed in range(4)]
    input_rows = [
        (5, texts[0]),
        (5, texts[0]),
        (None, texts[0]),
        (6, texts[1]),
        (6, texts[2]),
        (7, None),
        (8, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, input_rows))
    ).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        [(5, texts[0]), (6, texts[1]), (6, texts[2]), (7, None)]
    )
    assert preserves_conflicting_columns(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert compute_class_ids(spark, []) == []
