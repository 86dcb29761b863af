"""Derive standard access profiles by k-means clustering of database principals' grant sets.

Principals with identical sets are clustered as one weighted point. Centroids are stored in a table with one row per
distinct grant, because custom role names make the number of dimensions grow with the fleet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, desc, expr, lit, row_number, when

from grantwatch.functions.text import normalize_columns
from grantwatch.operators.joins import Dimension, join_dimension, join_stored_table
from grantwatch.operators.sets import deduplicate_sets
from grantwatch.workspace import materialize_measured

_NEGLIGIBLE_DISTANCE = 1e-9


def _count_holders_by(profile_col: str, num_profiles: int) -> Column:
    """Build an aggregate expression that returns an array with the number of principals in each profile."""
    return array(
        *(
            expr(f"nvl(sum(if({profile_col} = {profile}, copies, 0)), 0)")
            for profile in range(num_profiles)
        )
    )


def _compute_distances(
    elements: DataFrame, assignments: DataFrame, profile_sizes: list[int]
) -> DataFrame:
    """Compute each set's ``distance`` to the centroid of its assigned ``profile``, and find the ``nearest`` profile.

    The squared distance from a binary vector to a centroid is the set size, minus twice their dot product, plus the
    centroid's squared norm. All three terms are derived from integer counts.
    """
    profile_ids = range(len(profile_sizes))
    labelled = join_stored_table(
        elements, assignments.select("set_id", "profile"), ["set_id"], "left"
    )
    count_exprs = [
        expr(f"sum(if(profile = {p}, copies, 0)) AS held_{p}") for p in profile_ids
    ]
    centroids = Dimension(labelled.groupBy("element").agg(*count_exprs), ["element"])
    (sums_of_squares,) = centroids.rows.selectExpr(
        *(f"sum(CAST(held_{p} AS DEC(18,0)) * held_{p})" for p in profile_ids)
    ).collect()
    distances = [
        expr(
            f"greatest(size - 2 * sum(held_{p}) / {profile_sizes[p]} + {int(sums_of_squares[p]) / profile_sizes[p] ** 2!r}D, 0)"
        )
        for p in profile_ids
    ]
    is_nearest = f"distance <= array_min(distances) + {_NEGLIGIBLE_DISTANCE}"
    return (
        centroids.join_to(labelled)
        .groupBy("set_id", "size", "copies", "profile")
        .agg(array(*distances).alias("distances"))
        .withColumn("distance", expr("get(distances, profile)"))
        .withColumn(
            "nearest",
            expr(
                f"if({is_nearest}, profile, int(array_position(distances, array_min(distances))) - 1)"
            ),
        )
    )


def refill_empty_profiles(
    assignments: DataFrame, profile_sizes: list[int]
) -> tuple[DataFrame, list[int]]:
    """Reseed each empty profile with the worst-fitting set that can be moved without emptying its current profile."""
    profile_sizes = list(profile_sizes)
    while 0 in profile_sizes:
        empty_profile = profile_sizes.index(0)
        candidates = assignments.filter(
            lit(profile_sizes)[col("profile")] > col("copies")
        )
        worst_fit = candidates.orderBy(
            expr("-copies * array_min(distances)"), "set_id"
        ).first()
        is_worst_fit = expr(
            f"set_id.high = {worst_fit.set_id.high} AND set_id.low = {worst_fit.set_id.low}"
        )
        assignments = assignments.withColumn(
            "profile", when(is_worst_fit, empty_profile).otherwise(col("profile"))
        )
        profile_sizes[worst_fit.profile] -= worst_fit.copies
        profile_sizes[empty_profile] = worst_fit.copies
    return assignments, profile_sizes


def cluster_sets(elements: DataFrame, num_profiles: int, tolerance: float) -> DataFrame:
    """Return each distinct set's ``profile`` and ``distance``, using the most common sets as the initial centroids.

    Sets are reassigned to the nearest centroid until the fraction of principals that would move is at most ``tolerance``.
    """
    frequency_order = [desc("copies"), "set_id"]
    seeds = (
        elements.select("set_id", "copies")
        .distinct()
        .orderBy(*frequency_order)
        .limit(num_profiles)
    )
    assignments, metrics = materialize_measured(
        seeds.withColumn(
            "profile", row_number().over(Window.orderBy(*frequency_order)) - 1
        ),
        holders=_count_holders_by("profile", num_profiles),
    )
    profile_sizes = [count for count in metrics["holders"] if count]
    if not profile_sizes:
        return assignments.selectExpr("set_id", "profile", "0D AS distance")
    while True:
        set_distances, metrics = materialize_measured(
            _compute_distances(elements, assignments, profile_sizes),
            moving=expr("sum(if(profile = nearest, 0, copies))"),
            unplaced=expr("count_if(profile IS NULL)"),
            holders=_count_holders_by("nearest", len(profile_sizes)),
        )
        if not metrics["unplaced"] and metrics["moving"] <= tolerance * sum(
            profile_sizes
        ):
            return set_distances.select("set_id", "profile", "distance")
        assignments, profile_sizes = refill_empty_profiles(
            set_distances.withColumn("profile", col("nearest")), metrics["holders"]
        )


def build_access_profiles(
    database_snapshot: DataFrame, num_profiles: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Return each principal that holds database grants, with its profile and squared distance to the centroid."""
    principal_cols = ("database_name", "principal_name")
    grant_cols = ("permission_name", "permission_type")
    grant_sets = deduplicate_sets(
        database_snapshot.select(
            "instance_id", *normalize_columns(*principal_cols, *grant_cols)
        ),
        ["instance_id", *principal_cols],
        grant_cols,
    )
    clustered = join_dimension(
        grant_sets.owners,
        cluster_sets(grant_sets.elements, num_profiles, tolerance),
        ["set_id"],
    )
    return clustered.selectExpr(
        "instance_id", *principal_cols, "size AS grants", "profile", "distance"
    )
