"""Set deduplication and similarity. Sets are stored as one row per element, so none has to fit in one row or task."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    xxhash64,
)

from grantwatch.operators.joins import join_dimension, join_stored_table
from grantwatch.workspace import materialize, materialize_measured

_MIN_HASHES = 256
_MISS_PROBABILITY = 1e-4
_BLOCK_ROWS = 1000


@dataclass(frozen=True)
class DistinctSets:
    """Deduplicated sets and the mapping from each owner to its set.

    ``owners`` has the owner columns, ``set_id`` and ``size``. ``elements`` has a row per distinct set and element:
    ``set_id``, ``size``, ``copies`` (the number of owners) and ``element``. An element is a 128-bit digest stored as
    two longs. A set's id is the XOR of its elements, so a single XOR gives the id of the set with an element removed.
    """

    owners: DataFrame
    elements: DataFrame


def _digest_half(start: int) -> str:
    return f"CAST(conv(substr(_digest, {start}, 16), 16, -10) AS BIGINT)"


def deduplicate_sets(
    df: DataFrame, owner_cols: Sequence[str], element_cols: Sequence[str]
) -> DistinctSets:
    """Group rows into one set of ``element_cols`` values per owner, and deduplicate identical sets."""
    owner_cols = list(owner_cols)
    owner_elements = materialize(
        df.select(
            *owner_cols, sha2(to_json(struct(*element_cols)), 256).alias("_digest")
        )
        .selectExpr(
            *owner_cols,
            f"struct({_digest_half(1)} AS high, {_digest_half(17)} AS low) AS element",
        )
        .distinct()
    )
    owners = materialize(
        owner_elements.groupBy(*owner_cols).agg(
            expr(
                "struct(bit_xor(element.high) AS high, bit_xor(element.low) AS low) AS set_id"
            ),
            expr("count(*) AS size"),
        )
    )
    representatives = (
        owners.groupBy("set_id", "size")
        .agg(F.min(struct(*owner_cols)).alias("_owner"), expr("count(*) AS copies"))
        .select("set_id", "size", "copies", "_owner.*")
    )
    return DistinctSets(
        owners,
        materialize(
            join_dimension(owner_elements, representatives, owner_cols).drop(
                *owner_cols
            )
        ),
    )


def _find_pairs_differing_by_one(elements: DataFrame, max_size: int) -> DataFrame:
    """Pair each set smaller than ``max_size`` with its supersets that have exactly one more element."""
    smaller_sets = (
        elements.filter(f"size < {max_size}")
        .selectExpr("set_id AS set_a", "size AS size_a")
        .distinct()
    )
    leave_one_out = elements.filter(f"size <= {max_size}").selectExpr(
        "struct(set_id.high ^ element.high AS high, set_id.low ^ element.low AS low) AS set_a",
        "set_id AS set_b",
        "size AS size_b",
    )
    return join_dimension(leave_one_out, smaller_sets, ["set_a"]).withColumn(
        "shared", col("size_a")
    )


def _compute_minhash_signatures(elements: DataFrame) -> DataFrame:
    """Compute each set's MinHash signature in two stages: per block of elements, then across blocks."""
    block = expr(f"pmod(element.high, ceil(size / {_BLOCK_ROWS}))")
    block_signature = f"transform(sequence(1, {_MIN_HASHES}), seed -> array_min(transform(lows, low -> xxhash64(seed, low))))"
    set_signature = "reduce(parts, parts[0], (ours, theirs) -> zip_with(ours, theirs, (a, b) -> least(a, b)))"
    return (
        elements.groupBy("set_id", "size", block)
        .agg(collect_list("element.low").alias("lows"))
        .groupBy("set_id", "size")
        .agg(collect_list(expr(block_signature)).alias("parts"))
        .selectExpr("set_id", "size", f"{set_signature} AS signature")
    )


def _build_lsh_bands(num_sets: int, threshold: Fraction) -> Column:
    """Sample the signature indices of each LSH band. Bands widen with ``num_sets`` to limit false positives per set."""
    band_width = min(
        ceil((1 + log(num_sets + 1) / 5) / -log(threshold)), _MIN_HASHES // 4
    )
    num_bands = ceil(log(_MISS_PROBABILITY) / log(1 - threshold**band_width))
    rng = Random(0)
    bands = [rng.sample(range(_MIN_HASHES), band_width) for _ in range(num_bands)]
    return from_json(lit(str(bands)), "array<array<int>>")


def find_candidate_pairs(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that share an LSH bucket and whose sizes allow them to reach the threshold.

    To handle skew, large buckets are salted into blocks, and each block joins the full bucket in a separate task.
    """
    signatures, metrics = materialize_measured(
        _compute_minhash_signatures(elements), sets=count("*")
    )

    def hash_band(band: Column, band_index: Column) -> Column:
        return xxhash64(
            band_index, transform(band, lambda hash_index: col("signature")[hash_index])
        )

    buckets = explode(
        transform(_build_lsh_bands(metrics["sets"], threshold), hash_band)
    )
    members = materialize(signatures.select("set_id", "size", buckets.alias("bucket")))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    block_counts = bucket_sizes.selectExpr(
        "bucket", f"ceil(count / {_BLOCK_ROWS}) AS blocks"
    )
    members = materialize(join_dimension(members, block_counts, ["bucket"]))
    salted = members.selectExpr(
        "bucket",
        "pmod(hash(set_id), blocks) AS block",
        "set_id AS set_a",
        "size AS size_a",
    )
    replicated = members.selectExpr(
        "bucket",
        "explode(sequence(0, blocks - 1)) block",
        "set_id set_b",
        "size size_b",
    )
    return (
        salted.join(replicated, ["bucket", "block"])
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(f"size_a * {threshold.denominator} >= size_b * {threshold.numerator}")
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _with_intersection_sizes(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Add ``shared``, the exact intersection size of each pair. Disjoint pairs are dropped."""
    probes = join_stored_table(
        materialize(pairs), elements.selectExpr("set_id AS set_a", "element"), ["set_a"]
    )
    matches = join_stored_table(
        probes, elements.selectExpr("set_id AS set_b", "element"), ["set_b", "element"]
    )
    return matches.groupBy(*pairs.columns).agg(expr("count(*) AS shared"))


def find_similar_sets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the unique pairs of distinct sets whose exact Jaccard ``similarity`` is at least ``threshold``.

    The result has ``set_a``, ``set_b``, ``shared`` and ``similarity``. Small sets collide most often, but can only
    be similar if they differ by one element, so they are paired by lookup with no candidates to verify. Larger sets
    are paired by MinHash LSH, which misses about one in a thousand of the pairs right at the threshold.
    """
    if not 0 < threshold < 1:
        raise ValueError("The similarity threshold must lie strictly between 0 and 1.")
    min_lsh_size = ceil(2 * threshold / (1 - threshold))
    large_sets = elements.filter(f"size >= {min_lsh_size}")
    pairs = _find_pairs_differing_by_one(elements, min_lsh_size).unionByName(
        _with_intersection_sizes(
            find_candidate_pairs(large_sets, threshold), large_sets
        )
    )
    return (
        pairs.withColumn("_union", expr("size_a + size_b - shared"))
        .filter(f"shared * {threshold.denominator} >= _union * {threshold.numerator}")
        .selectExpr("set_a", "set_b", "shared", "shared / _union AS similarity")
    )
