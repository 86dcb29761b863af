"""Vectorized tokenization, shingling and character classification for small batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    expand_segment_indices,
    sizes_to_offsets,
    rehash,
    splitmix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a small set of ASCII characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


class Tokens:
    """Tokens defined as the maximal runs of bytes selected by ``mask``. A token never spans two texts."""

    def __init__(self, texts: Ragged, mask: np.ndarray):
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = texts.sizes > 0
        first_indices = texts.offsets[:-1][non_empty]
        last_indices = texts.offsets[1:][non_empty] - 1
        is_start[first_indices], is_end[last_indices] = (
            mask[first_indices],
            mask[last_indices],
        )
        self.texts, self.inside = texts, mask
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(is_end) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each token, grouped by text. Tokens are read in 8-byte blocks."""
        padded = np.concatenate((self.texts.values, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.texts.values), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = rehash(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_ids = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_ids] - 1) // 8
        token_ids, positions = expand_segment_indices(num_extra)
        starts = self.starts[long_ids][token_ids] + 8 * (positions + 1)
        remaining = self.ends[long_ids][token_ids] - starts
        block_hashes = rehash(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)], remaining
        )
        hashes[long_ids] = splitmix64(
            hashes[long_ids]
            + np.add.reduceat(block_hashes, sizes_to_offsets(num_extra)[:-1])
        )
        return Ragged(hashes, self.offsets)

    def strings(self) -> pa.Array:
        """Return all tokens in order as a flat string array."""
        return (
            Ragged(
                self.texts.values[self.inside],
                sizes_to_offsets(self.ends - self.starts),
            )
            .to_bytes()
            .cast(pa.string())
        )

    def contain(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each token contains a byte selected by ``mask``."""
        return np.logical_or.reduceat(mask & self.inside, self.starts)


def words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, keeping punctuation."""
    rows = Ragged.from_bytes(texts)
    return Tokens(rows, ~is_space(rows.values))


def extract_terms(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    rows = Ragged.from_bytes(pc.utf8_lower(texts))
    is_alnum = is_between(rows.values, "a", "z") | is_between(rows.values, "0", "9")
    non_ascii = np.flatnonzero(rows.values >= 0x80)
    encoded = rows.values[non_ascii]
    is_alnum[non_ascii] = np.strings.isalnum(decode_code_points(encoded).view("U1"))[
        np.cumsum(encoded >= 0xC0) - 1
    ]
    return Tokens(rows, is_alnum)


def hash_shingles(tokens: Ragged, width: int, keep_short: bool = False) -> Ragged:
    """Hash each shingle of ``width`` token hashes. With ``keep_short``, a shorter non-empty text yields one shingle."""
    sizes = tokens.sizes
    pad_offsets = np.arange(len(tokens)) * (width - 1)
    length = len(tokens.values) + len(tokens) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[np.arange(len(tokens.values)) + np.repeat(pad_offsets, sizes)] = (
        tokens.values
    )
    rolling_hashes = padded[:length].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + length]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, int(keep_short)))
    offsets = sizes_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        tokens.offsets[:-1] + pad_offsets - offsets[:-1], counts
    )
    return Ragged(splitmix64(rolling_hashes[starts]), offsets)
