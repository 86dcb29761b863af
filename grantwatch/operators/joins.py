"""Skew-aware joins that broadcast tables known to be small and otherwise salt hot keys.

Spark's built-in skew handling is not enough here. It cannot split a key if the other side is an aggregate, and it
measures compressed bytes, so it misses skew caused by duplicate rows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64

from grantwatch.operators.sizing import (
    HOT_KEY_ROWS,
    can_broadcast,
    fits_one_task,
    limit,
    is_broadcastable_table,
    estimate_size_in_memory,
)
from grantwatch.workspace import materialize_measured

_SAMPLES_PER_TASK = 100
# A broadcast sends each row to the driver and then to every executor, whereas a shuffle transfers it only once.
_FACTS_PER_BROADCAST_ROW = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (expr(f"{key} <=> {right_key}") for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return keys with too many rows for one task and their salt counts (``_salts``), or None if there are none.

    Counts are estimated from a sample. They affect only partitioning, never the join result. The table is
    broadcast because it has at most one row per task's worth of fact rows.
    """
    rows_per_task = limit(facts.sparkSession, HOT_KEY_ROWS)
    samples_per_task = min(rows_per_task, _SAMPLES_PER_TASK)
    sampled_keys = (
        facts.select(*keys).dropna().sample(samples_per_task / rows_per_task, seed=0)
    )
    sampled_keys, metrics = materialize_measured(sampled_keys, count=count("*"))
    if metrics["count"] <= samples_per_task:
        return None
    salt_counts = sampled_keys.groupBy(*keys).agg(
        expr(f"CAST(ceil(count(*) / {samples_per_task}) AS INT) AS _salts")
    )
    hot_keys, metrics = materialize_measured(
        salt_counts.filter("_salts > 1"), count=count("*")
    )
    return broadcast(hot_keys) if metrics["count"] else None


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    sized_by: DataFrame | None = None,
    always_shuffle: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in ``facts`` in proportion to its row count.

    Only rows of ``other`` with a hot key are replicated. Fact rows with a null key never match, so they can take any
    salt. The salt is derived from the ``spread_by`` columns if given, or else from the input partition ID, which also
    distributes duplicate rows. Both are deterministic across task retries.

    Detecting hot keys takes an extra scan of ``facts``. If that is expensive, pass a table with the same keys as
    ``sized_by``. Unless ``always_shuffle`` is set, Spark may still broadcast a side whose files are small.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(facts if sized_by is None else sized_by, keys)

    def with_salt_counts(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_salts", lit(1))
            if hot_keys is None
            else rows.join(hot_keys, keys, "left")
        )

    salt_source = (
        f"hash({', '.join(spread_by)})" if spread_by else "spark_partition_id()"
    )
    salt_expr = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, {salt_source}, pmod({salt_source}, nvl(_salts, 1)))"
    salted = with_salt_counts(facts).withColumn("_salt", expr(salt_expr))
    replicated = with_salt_counts(other).withColumn(
        "_salt", expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    if always_shuffle:
        replicated = replicated.hint("merge")
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_stored_table(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts with no duplicate rows to a file-backed table, whose size is cheap to estimate."""
    if fits_one_task(facts):
        return facts.join(table, list(keys), how)
    if is_broadcastable_table(table):
        return facts.join(broadcast(table), list(keys), how)
    return salted_join(facts, table, keys, how, spread_by=facts.columns)


def join_large_table(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`join_stored_table`, but to a table that grows with the facts and is rarely worth broadcasting.

    Unless both sides fit in one task, the table is broadcast only if it is small and ``facts`` has several times as many
    rows. If ``facts`` is expensive to scan, pass a table with the same keys as ``sized_by`` to count and sample instead.
    """
    if fits_one_task(facts, table):
        return facts.join(table, list(keys), how)
    fact_count = (facts if sized_by is None else sized_by).count()
    if (
        fact_count >= _FACTS_PER_BROADCAST_ROW * table.count()
        and is_broadcastable_table(table)
    ):
        return facts.join(broadcast(table), list(keys), how)
    return salted_join(
        facts,
        table,
        keys,
        how,
        spread_by=facts.columns,
        sized_by=sized_by,
        always_shuffle=True,
    )


class Dimension:
    """A table with few rows per key, materialized and sized once for joining to skewed facts.

    Otherwise, Spark would learn the size of an aggregate only after it had also shuffled the facts.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows, metrics = materialize_measured(
            rows, size_bytes=estimate_size_in_memory(rows)
        )
        self.size_bytes = metrics["size_bytes"] or 0

    def join_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table, using a broadcast join if it is small enough and a salted join otherwise."""
        if can_broadcast(facts.sparkSession, self.size_bytes):
            return facts.join(broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a computed table with few rows per key, using :class:`Dimension` unless both fit in one task."""
    if fits_one_task(facts, dimension):
        return facts.join(dimension, list(keys), how)
    return Dimension(dimension, keys).join_to(facts, how)


def prefilter_by_hash(
    rows: DataFrame, hash_expr: Column, target_hashes: DataFrame
) -> DataFrame:
    """Reduce shuffle input by keeping rows whose ``hash_expr`` appears in the single-column ``target_hashes``.

    The filter is skipped if the input is small or filtering would itself need a shuffle. The result may therefore
    contain false positives, so callers must apply an exact match afterwards.
    """
    if fits_one_task(rows):
        return rows
    hashes = Dimension(target_hashes.toDF("_hash"), ["_hash"])
    if not can_broadcast(rows.sparkSession, hashes.size_bytes):
        return rows
    return hashes.join_to(rows.withColumn("_hash", hash_expr), "left_semi").drop(
        "_hash"
    )


def anti_join_wide_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join on wide keys. If the key hashes of ``other`` can be broadcast, only rows matching a hash are shuffled."""
    keys, hash_expr = list(keys), xxhash64(
        *(col(key).cast("string") for key in keys)
    ).alias("_hash")
    hashes = (
        None if fits_one_task(other) else Dimension(other.select(hash_expr), ["_hash"])
    )
    if hashes is None or not can_broadcast(rows.sparkSession, hashes.size_bytes):
        return rows.join(other, keys, "left_anti")
    unmatched, candidates = (
        hashes.join_to(rows.select("*", hash_expr), how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return candidates.join(other, keys, "left_anti").unionByName(unmatched)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
