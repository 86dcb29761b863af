"""Byte-level byte-pair encoding (BPE) and decoding, using the merge ranks of a given vocabulary.

A regex pre-tokenizes each text into pieces. The distinct pieces in a chunk are bucketed by length into padded
matrices. Each iteration merges the leftmost lowest-ranked pair in every row, shrinks the matrix by one column and
removes finished rows. No shuffle is needed: the vocabulary, whose size is validated, is serialized with the tasks.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    expand_segment_indices,
    sizes_to_offsets,
    to_struct_array,
    find_true_runs,
)
from grantwatch.llm.frames import apply_chunked_udf, sanitize_text, with_struct_fields

# Pre-tokenizer of the public 50k byte-level vocabularies: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCAB_SIZE = 2**20
# Sentinel used both for matrix padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = _MAX_VOCAB_SIZE
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_CHUNK_BYTES = 2**20


class PairRanks:
    """An open-addressing hash table that maps a pair of adjacent tokens to the rank of their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (3 * len(ranks) + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._ranks = np.full(2**self._bits, _NO_TOKEN, np.int32)
        keys, slots = self._first_slots(left, right)
        while len(keys):
            candidates = np.flatnonzero(self._ranks[slots] == _NO_TOKEN)
            inserted = candidates[np.unique(slots[candidates], return_index=True)[1]]
            self._keys[slots[inserted]], self._ranks[slots[inserted]] = (
                keys[inserted],
                ranks[inserted],
            )
            keys, ranks, slots = (
                np.delete(array, inserted) for array in (keys, ranks, self._next(slots))
            )

    def _first_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = ((left.astype(np.int64) << 32) | right).view(np.uint64).ravel()
        return keys, ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._first_slots(left, right)
        ranks = self._ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_TOKEN) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = next_slots = self._next(slots[collisions])
            ranks[collisions] = self._ranks[next_slots]
            collisions = collisions[
                (ranks[collisions] != _NO_TOKEN)
                & (self._keys[next_slots] != keys[collisions])
            ]
        return ranks.reshape(left.shape)


def _merge_matrix(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply all possible BPE merges to each row. The last column must be padding; the result is also padded."""
    result = np.full_like(ids, _NO_TOKEN)
    source_rows = np.arange(len(ids))
    ranks = pair_ranks(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(ids)), merge_pos]
        active = merged_ids != _NO_TOKEN
        result[source_rows[~active], : ids.shape[1]] = ids[~active]
        ids, ranks, source_rows, merge_pos, merged_ids = (
            array[active] for array in (ids, ranks, source_rows, merge_pos, merged_ids)
        )
        is_prefix = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
        ids, ranks = np.where(is_prefix, ids[:, :-1], ids[:, 1:]), np.where(
            is_prefix, ranks[:, :-1], ranks[:, 1:]
        )
        rows = np.arange(len(ids))
        ids[rows, merge_pos] = merged_ids
        ranks[rows, merge_pos] = pair_ranks(merged_ids, ids[rows, merge_pos + 1])
        # For the first column, index -1 wraps around to the padding column, which never merges.
        ranks[rows, merge_pos - 1] = pair_ranks(ids[rows, merge_pos - 1], merged_ids)
    return result


def _merge_long_row(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply BPE merges to a very long piece, where one merge per iteration would take quadratic time.

    Consecutive merges that produce the same token are batched. A batch ends after any merge that creates a
    lower-ranked pair, so the merge order is identical to that of :func:`_merge_matrix`.
    """
    ids = np.append(ids, np.int32(_NO_TOKEN))
    ranks = pair_ranks(ids, np.roll(ids, -1))
    while (min_rank := ranks.min()) != _NO_TOKEN:
        starts, ends = find_true_runs(ranks == min_rank)
        run_indices, pair_indices = expand_segment_indices((ends - starts + 1) // 2)
        pos = starts[run_indices] + 2 * pair_indices
        merged_ids = np.full(len(pos), min_rank)
        left_ids = np.where(np.diff(pos, prepend=-3) == 2, min_rank, ids[pos - 1])
        cutoffs = np.flatnonzero(
            np.minimum(
                pair_ranks(left_ids, merged_ids), pair_ranks(merged_ids, ids[pos + 2])
            )
            < min_rank
        )
        if len(cutoffs):
            pos = pos[: cutoffs[0] + 1]
        ids[pos] = min_rank
        ids = np.delete(ids, pos + 1)
        ranks = np.delete(ranks, pos + 1)
        pos -= np.arange(len(pos))
        ranks[pos], ranks[pos - 1] = pair_ranks(ids[pos], ids[pos + 1]), pair_ranks(
            ids[pos - 1], ids[pos]
        )
    return ids[:-1]


class Vocabulary:
    """A BPE vocabulary: token ranks and the regex that splits text into independently encoded pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        if max(ranks.values()) >= _MAX_VOCAB_SIZE:
            raise ValueError(f"Ranks must lie below {_MAX_VOCAB_SIZE}.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._rank_of = PairRanks(*np.array(pairs, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode each piece by overwriting its leading byte ids with token ids, then dropping the unused positions."""
        rows = Ragged.from_bytes(pieces)
        ids = self._byte_ids[rows.values]
        starts = rows.offsets[:-1]
        sizes = rows.sizes
        vocab_ids = pc.fill_null(pc.index_in(pieces, self._tokens), -1).to_numpy()
        is_token = vocab_ids >= 0
        ids[np.repeat(is_token, sizes)] = _NO_TOKEN
        ids[starts[is_token]] = vocab_ids[is_token]
        buckets = np.where(is_token, -1, np.searchsorted(_BUCKET_WIDTHS, sizes))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            byte_indices = rows.places(piece_indices).values
            data_mask = np.arange(width + 1) < sizes[piece_indices, None]
            matrix = np.full(data_mask.shape, _NO_TOKEN, np.int32)
            matrix[data_mask] = ids[byte_indices]
            ids[byte_indices] = _merge_matrix(matrix, self._rank_of)[data_mask]
        for piece_index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            row = ids[starts[piece_index] : starts[piece_index] + sizes[piece_index]]
            merged_ids = _merge_long_row(row, self._rank_of)
            row[: len(merged_ids)], row[len(merged_ids) :] = merged_ids, _NO_TOKEN
        is_valid = ids != _NO_TOKEN
        return Ragged(ids[is_valid], sizes_to_offsets(rows.sums(is_valid)))

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        split_texts = [
            pa.array(self._pattern.findall(text, concurrent=False), pa.binary())
            for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(split_texts).dictionary_encode()
        ids = Ragged.from_bytes(
            self._encode_pieces(pieces.dictionary).to_bytes().take(pieces.indices),
            "<i4",
        )
        return Ragged(
            ids.values,
            ids.offsets[
                sizes_to_offsets(np.array([len(parts) for parts in split_texts]))
            ],
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes. Rows containing an unknown id decode to null."""
        in_range = (ids.values >= 0) & (ids.values < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids.values, 0).astype(np.int32), mask=~in_range)
        )
        token_bytes = Ragged.from_bytes(tokens)
        is_valid = ids.sums(tokens.is_null().to_numpy(zero_copy_only=False)) == 0
        return pc.if_else(
            is_valid,
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_bytes(),
            None,
        )


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize ``text``, adding the ``token_ids`` and ``n_tokens`` columns.

    Special tokens are treated as ordinary text, and null or empty text produces no tokens. When pairs tie on rank,
    the leftmost is merged first.

    The ids are an array by default. With ``packed``, they are little-endian 32-bit integers that training data
    loaders can memory-map. ``and_decode`` also adds the output of :func:`decode`, without needing a second Python
    worker per task.
    """

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded = {"decoded": vocabulary.decode(ids)} if and_decode else {}
        return to_struct_array(
            token_ids=ids.to_bytes() if packed else ids.to_lists(),
            n_tokens=ids.sizes,
            **decoded,
        )

    fields = [
        f"token_ids {'binary' if packed else 'array<int>'}",
        "n_tokens bigint",
        *["decoded binary"] * and_decode,
    ]
    return with_struct_fields(
        df,
        apply_chunked_udf(
            encode_texts, ", ".join(fields), sanitize_text(), chunk_bytes=_CHUNK_BYTES
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, in array or packed form, into the binary column ``decoded``.

    Null input decodes to empty bytes, and rows containing an unknown id decode to null.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        is_list = pa.types.is_list(ids.type)
        return vocabulary.decode(
            Ragged.from_lists(ids) if is_list else Ragged.from_bytes(ids, "<i4")
        )

    return df.withColumn(
        "decoded", apply_chunked_udf(decode_ids, "binary", col("token_ids"))
    )
