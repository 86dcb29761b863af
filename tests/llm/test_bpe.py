"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from grantwatch.llm import bpe
from grantwatch.llm.queries import default_vocabulary
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.text() | st.text(" \t\n\r\x1c\x85\xa0'sdlA1٣é倉🔑\0"),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first_with_arbitrary_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = [
        "".join(rng.choices("aab", k=length))
        for length in (*range(40), 511, 512, 513, 1500)
    ] + ["a" * 1001]
    ids = bpe.Vocabulary(ranks).encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [*map(make_reference_encoder(ranks), texts)]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, packed):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 20_001,
        generate_prose(1, 60_000, "bb"),
        (None, "twin"),
        (None, "twin"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    records = bpe.decode(
        bpe.encode(docs_df.withColumn("n_tokens", docs_df.text), vocabulary, packed),
        vocabulary,
    ).collect()
    assert len(records) == len(texts) and preserves_conflicting_columns(records)
    for record in records:
        ids = (
            np.frombuffer(record.token_ids, "<u4").tolist()
            if packed
            else record.token_ids
        )
        assert (ids, record.n_tokens) == (expected_ids(record.text or ""), len(ids))
        assert record.decoded == (record.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([64],), ([64, 50256],), ([-1],), ([None],)],
    )
    assert [
        row.decoded
        for row in bpe.decode(token_ids_df.coalesce(1), vocabulary).collect()
    ] == [b"", b"a", None, None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
