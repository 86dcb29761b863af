"""Diffs between versioned full snapshots of a table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched, chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

GRANT = "GRANT"
REVOKE = "REVOKE"

_MASK_BITS = 63


def consecutive_pairs(versions: Iterable[int]) -> dict[int, int]:
    """Map every version above 1 to the previous version number."""
    return {version: version - 1 for version in versions if version > 1}


def collect_versions_by_key(
    df: DataFrame, keys: Sequence[Column], version_col: str, null_safe: bool = True
) -> Column:
    """Collect the versions that contain each row's keys. Unless ``null_safe``, a null key matches nothing.

    The keys are nearly unique within a version, so a window partition holds about one row per version. Rows that
    cannot match are salted with a hash of their values to avoid skew.
    """
    if null_safe:
        return collect_set(version_col).over(Window.partitionBy(*keys))
    keys_not_null = reduce(and_, (key.isNotNull() for key in keys))
    window = Window.partitionBy(*keys, when(~keys_not_null, F.hash(*df.columns)))
    return when(keys_not_null, collect_set(version_col).over(window)).otherwise(array())


def _look_up(mapping: Mapping[int, int], key_col: str) -> Column:
    map_expr = create_map(*map(lit, chain.from_iterable(mapping.items()))).cast(
        "map<int,int>"
    )
    return try_element_at(map_expr, key_col)


def _find_unmatched_rows(
    df: DataFrame, version_col: str, pairs: Mapping[int, int]
) -> DataFrame:
    """Emit each row once per comparison in which the other version is missing from its ``_versions``."""
    older = _look_up(pairs, version_col)
    newer = _look_up({old: new for new, old in pairs.items()}, version_col)

    def tag_if_missing(
        other_version: Column, run_id: Column, change_type: str
    ) -> Column:
        tag = struct(
            run_id.alias("run_id"), lit(change_type).alias("permission_change")
        )
        return when(~array_contains("_versions", other_version), tag)

    changes = array(
        tag_if_missing(older, col(version_col), GRANT),
        tag_if_missing(newer, newer, REVOKE),
    )
    return (
        df.select("*", inline(changes))
        .filter("permission_change IS NOT NULL")
        .drop("_versions")
    )


def diff_versions(
    df: DataFrame,
    keys: Sequence[Column],
    version_col: str,
    pairs: Mapping[int, int],
    null_safe: bool = True,
) -> DataFrame:
    """Return the added and removed rows for any number of version pairs, using a single shuffle.

    ``pairs`` maps each newer version to the older one that it is compared with. Two columns are added:
    ``run_id`` (the newer version) and ``permission_change`` (GRANT for an added row, REVOKE for a removed one).
    """
    return _find_unmatched_rows(
        df.withColumn(
            "_versions", collect_versions_by_key(df, keys, version_col, null_safe)
        ),
        version_col,
        pairs,
    )


def _collapse_versions(df: DataFrame, version_col: str) -> DataFrame:
    """Deduplicate rows across versions, listing each row's ``_versions`` in ascending order."""
    value_cols = [name for name in df.columns if name != version_col]
    return df.groupBy(*value_cols).agg(
        sort_array(collect_set(version_col)).alias("_versions")
    )


def _collapse_compared_versions(
    df: DataFrame, version_col: str, pairs: Mapping[int, int]
) -> DataFrame:
    """Like :func:`_collapse_versions`, but only for the versions in ``pairs``.

    Versions are aggregated as bitmasks because ``collect_set`` would cause all rows to be sorted.
    """
    masks, version_exprs = [], []
    for index, batch in enumerate(
        batched(sorted({*pairs, *pairs.values()}), _MASK_BITS)
    ):
        bits = ", ".join(f"{version}, {1 << bit}L" for bit, version in enumerate(batch))
        masks.append(
            expr(f"bit_or(try_element_at(map({bits}), {version_col})) AS _mask_{index}")
        )
        version_exprs += [
            f"if(getbit(_mask_{index}, {bit}) = 1, {version}, NULL)"
            for bit, version in enumerate(batch)
        ]
    if not masks:
        return _collapse_versions(df, version_col)
    value_cols = [name for name in df.columns if name != version_col]
    versions = expr(f"array_compact(array({', '.join(version_exprs)})) AS _versions")
    return df.groupBy(*value_cols).agg(*masks).select(*value_cols, versions)


def diff_sets(df: DataFrame, version_col: str, pairs: Mapping[int, int]) -> DataFrame:
    """Like :func:`diff_versions`, but match on all columns and deduplicate rows in the same shuffle."""
    deduplicated = _collapse_compared_versions(df, version_col, pairs)
    return _find_unmatched_rows(
        deduplicated.withColumn(version_col, explode("_versions")), version_col, pairs
    )


def diff_series(
    df: DataFrame,
    keys: Sequence[Column],
    version_col: str,
    pairs: Mapping[int, int],
    null_safe: bool = True,
) -> DataFrame:
    """Like :func:`diff_versions`, but for many mostly unchanged versions. Each distinct row is compared only once."""
    deduplicated = _collapse_compared_versions(
        df, version_col, pairs
    ).withColumnRenamed("_versions", "_own")
    matched = deduplicated.withColumn(
        "_versions",
        flatten(collect_versions_by_key(deduplicated, keys, "_own", null_safe)),
    )
    return _find_unmatched_rows(
        matched.withColumn(version_col, explode("_own")).drop("_own"),
        version_col,
        pairs,
    )


def find_version_ranges(
    df: DataFrame, version_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each distinct row once per contiguous version range, from ``start_col`` to ``end_col`` inclusive."""
    starts = "filter(_versions, (v, i) -> get(_versions, i - 1) IS DISTINCT FROM v - 1)"
    ends = "filter(_versions, (v, i) -> get(_versions, i + 1) IS DISTINCT FROM v + 1)"
    bounds = f"inline(arrays_zip({starts}, {ends})) AS ({start_col}, {end_col})"
    return _collapse_versions(df, version_col).selectExpr("*", bounds).drop("_versions")
