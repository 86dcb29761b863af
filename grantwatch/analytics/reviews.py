"""Fleet-wide grant statistics and samples for periodic access reviews."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from grantwatch.functions.text import fold, normalize_columns
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.operators.ordering import number_rows
from grantwatch.operators.sets import deduplicate_sets, find_similar_sets
from grantwatch.plans.snapshots import NO_LOGIN
from grantwatch.tables import DATABASE_GRANT_COLUMNS
from grantwatch.workspace import materialize

_QUANTILE_ACCURACY = 10_000
_CLONE_BLOCKS = 1024


def _filter_known_logins(grants: DataFrame) -> DataFrame:
    """Normalize login names and keep only the grants that belong to a known login."""
    return grants.withColumn("login_name", fold("login_name")).filter(
        col("login_name") != NO_LOGIN.lower()
    )


def compute_login_footprint(
    server_snapshot: DataFrame, database_snapshot: DataFrame
) -> DataFrame:
    """Count grants, instances and databases per login, and rank logins by grant count. Ties share a rank."""
    grants = union_all(
        server_snapshot.select("instance_id", "login_name"),
        database_snapshot.select(
            "instance_id", "login_name", *normalize_columns("database_name")
        ),
    )
    login_counts = materialize(
        _filter_known_logins(grants)
        .groupBy("login_name")
        .agg(
            expr("count_if(database_name IS NULL) AS server_grants"),
            expr("count(database_name) AS database_grants"),
            expr("count(DISTINCT instance_id) AS instances"),
            expr("count(DISTINCT instance_id, database_name) AS databases"),
            expr("count(*) AS total"),
        )
    )
    # The unpartitioned window ranks only the distinct totals, of which there are at most sqrt(2n) for n grants.
    higher_ranked_count = F.sum("count").over(Window.orderBy(desc("total"))) - col(
        "count"
    )
    ranks = (
        login_counts.groupBy("total")
        .count()
        .select("total", (higher_ranked_count + 1).alias("access_rank"))
    )
    return join_dimension(login_counts, ranks, ["total"]).drop("total")


def compute_grant_count_quantiles(
    database_snapshots: DataFrame, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute approximate percentiles of database grants per login for each snapshot. The maximum is exact."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        _filter_known_logins(database_snapshots)
        .groupBy("id_snap", "login_name")
        .count()
        .groupBy("id_snap")
        .agg(
            expr("count(*) AS logins"),
            F.max("count").alias("most"),
            percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr(
            "id_snap",
            "percent",
            "logins",
            "if(percent = 100, most, estimates[index]) AS grants",
        )
    )


def sample_grants_for_review(
    database_snapshot: DataFrame, percent: int = 5, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of exactly ``percent`` of the grants per instance and permission type, rounded up.

    Rows are selected by a seeded hash of their values, so the sample does not depend on input partitioning.
    """
    sample_hash = xxhash64(lit(seed), "instance_id", *map(fold, DATABASE_GRANT_COLUMNS))
    strata = database_snapshot.withColumn("_kind", fold("permission_type"))
    sort_keys = [sample_hash, *map(col, DATABASE_GRANT_COLUMNS)]
    numbered_grants = number_rows(
        strata, ["instance_id", "_kind"], sort_keys, "_draw", group_size="stratum_rows"
    )
    return numbered_grants.filter(
        f"(_draw - 1) * 100 < stratum_rows * {percent}"
    ).select("instance_id", *DATABASE_GRANT_COLUMNS, "stratum_rows")


def find_similar_logins(
    database_snapshot: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    min_grants: int = 3,
) -> DataFrame:
    """Find pairs of logins whose database grant sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before comparison, and matching set pairs are then expanded into login pairs.
    """
    grant_columns = ("database_name", "permission_name", "permission_type")
    grants = _filter_known_logins(database_snapshot).select(
        "login_name", "instance_id", *normalize_columns(*grant_columns)
    )
    grant_sets = deduplicate_sets(
        grants, ["login_name"], ["instance_id", *grant_columns]
    )
    elements = grant_sets.elements.filter(f"size >= {min_grants}")
    identical_pairs = elements.filter("copies > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS shared", "1D AS similarity"
    )
    # Salt both sides to avoid skew: the pairs from a large group of identical logins are spread across many tasks.
    logins = grant_sets.owners.withColumn(
        "block", expr(f"pmod(hash(login_name), {_CLONE_BLOCKS})")
    )
    blocks = logins.groupBy("set_id").agg(collect_set("block").alias("blocks"))
    pairs = materialize(
        find_similar_sets(elements, threshold).unionByName(identical_pairs.distinct())
    )
    for side in "ab":
        pairs = join_dimension(
            pairs, blocks.toDF(f"set_{side}", f"blocks_{side}"), [f"set_{side}"]
        )
    for side in "ab":
        members = logins.selectExpr(
            f"set_id AS set_{side}", "block", f"login_name AS {side}"
        )
        pairs = pairs.withColumn("block", explode(f"blocks_{side}")).join(
            members, [f"set_{side}", "block"]
        )
    return pairs.filter("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS login_a",
        "greatest(a, b) AS login_b",
        "shared AS shared_grants",
        "similarity",
    )
