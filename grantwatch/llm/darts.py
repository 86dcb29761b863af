"""DartMinHash: weighted MinHash signatures whose cost scales with the size of the set (Christiani, 2020).

Each element has a weight-by-rank plane divided into unit regions. A region's hash determines the number and positions
of its darts (pseudorandom points). A dart hits a set if it falls below the element's weight, and each signature
coordinate keeps the lowest-ranked hit that hashes to it. The probability that two sets match in a coordinate equals
their weighted Jaccard similarity.
"""

import math

import numpy as np

from grantwatch.llm.arrays import GOLDEN_GAMMA, Ragged, expand_segment_indices, rehash

EMPTY = np.uint64(2**64 - 1)

_COUNT_BITS = 12
# Inverse CDF lookup table for the Poisson distribution with mean 1, indexed by the high bits of a hash.
_DARTS_IN_REGION = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(2**_COUNT_BITS) + 0.5) / 2**_COUNT_BITS,
)
# Dart bit layout, from high to low: rank within the region, weight within the region, signature coordinate.
_FIELD_BITS = 16
_FIELD = 2**_FIELD_BITS - 1


def compute_signatures(
    elements: Ragged, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of length ``num_hashes`` for each weighted set of hashes.

    The initial rank range is large enough to expect a hit in every coordinate, and is extended for sets whose
    signatures are still incomplete. Sets with zero total weight get :data:`EMPTY` in every coordinate.
    """
    signatures = np.full((len(elements), num_hashes), EMPTY)
    total_weights = elements.sums(weights)
    element_indices, weight_levels = expand_segment_indices(
        np.ceil(weights).astype(np.int64)
    )
    level_hashes = rehash(elements.values[element_indices], weight_levels)
    row_indices = elements.owners[element_indices]
    thresholds = (weights[element_indices] - weight_levels) * 2.0**_FIELD_BITS
    rank_start = np.zeros(len(elements), np.int64)
    target_hits = num_hashes * (math.log(num_hashes) + 1)
    while len(level_hashes):
        rank_end = np.ceil(
            target_hits / np.where(total_weights > 0, total_weights, np.inf)
        ).astype(np.int64)
        level_indices, rank_offsets = expand_segment_indices(
            (rank_end - rank_start)[row_indices]
        )
        region_ranks = rank_start[row_indices][level_indices] + rank_offsets
        region_hashes = rehash(level_hashes[level_indices], region_ranks)
        region_indices, dart_indices = expand_segment_indices(
            _DARTS_IN_REGION[(region_hashes >> (64 - _COUNT_BITS)).view(np.int64)]
        )
        darts = rehash(region_hashes[region_indices], dart_indices)
        level_indices = level_indices[region_indices]
        dart_ranks = (region_ranks[region_indices].view(np.uint64) << 44) | (
            darts >> 20
        )
        dart_ranks[(darts >> _FIELD_BITS) & _FIELD >= thresholds[level_indices]] = EMPTY
        coordinates = (((darts & _FIELD) * num_hashes) >> _FIELD_BITS).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            row_indices[level_indices] * num_hashes + coordinates,
            dart_ranks,
        )
        incomplete = (signatures == EMPTY).any(axis=1)[row_indices]
        level_hashes = level_hashes[incomplete]
        row_indices = row_indices[incomplete]
        thresholds = thresholds[incomplete]
        rank_start = rank_end
        target_hits = target_hits + 2 * num_hashes
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one hash per LSH band of each signature."""
    bands = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinate in range(bands.shape[2]):
        keys = rehash(keys ^ bands[:, :, coordinate], coordinate)
    return keys
