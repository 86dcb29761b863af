"""Detect days on which a login's activity deviates from its own baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, hour, lit

from grantwatch.functions.text import fold
from grantwatch.functions.times import day_of
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.ordering import number_rows
from grantwatch.workspace import materialize_measured

FEATURES = ("hour", "action", "instance", "target")

# Weight, in events, of the fleet-wide prior used to smooth each login's baseline.
_FLEET_WEIGHT = 5


def _count_feature_values(history: DataFrame) -> DataFrame:
    """Count occurrences of each feature value per login and day."""
    return (
        history.select(
            fold("session_server_principal_name").alias("login"),
            day_of("event_time").alias("day"),
            hour("event_time").cast("string").alias("hour"),
            fold("action_name").alias("action"),
            col("instance_id").cast("string").alias("instance"),
            coalesce(fold("target_server_principal_name"), lit("")).alias("target"),
        )
        .filter("login <> ''")
        .unpivot(["login", "day"], list(FEATURES), "trait", "value")
        .groupBy("login", "day", "trait", "value")
        .agg(expr("count(*) AS times"))
    )


def _compute_surprisal(counts: DataFrame, fleet_event_count: int) -> DataFrame:
    """Compute the surprisal, in bits, of each day's feature values, using the login's other days as the baseline.

    Each window partition holds one row per day, regardless of the login's event volume.
    """
    fleet_shares = counts.groupBy("trait", "value").agg(
        expr(f"sum(times) / {fleet_event_count} AS fleet_share")
    )
    daily_totals = (
        counts.filter("trait = 'hour'")
        .groupBy("login", "day")
        .agg(expr("sum(times) AS events"))
    )
    daily_totals = daily_totals.withColumn(
        "usual_events",
        F.sum("events").over(Window.partitionBy("login")) - col("events"),
    )
    baseline_count = F.sum("times").over(
        Window.partitionBy("login", "trait", "value")
    ) - col("times")
    with_baseline = join_dimension(
        counts.withColumn("usual_times", baseline_count),
        fleet_shares,
        ["trait", "value"],
    )
    probability = f"(usual_times + {_FLEET_WEIGHT} * fleet_share) / (usual_events + {_FLEET_WEIGHT})"
    return join_dimension(with_baseline, daily_totals, ["login", "day"]).withColumn(
        "bits", expr(f"-times * log2({probability})")
    )


def rank_behaviour_anomalies(history: DataFrame) -> DataFrame:
    """Rank login-days by how far their hours, actions, instances and targets deviate from the login's other days.

    A feature's deviation is the day's mean surprisal minus that of the login's other days, so a login with
    consistently varied activity is not flagged. It is weighted by both sample sizes, and is zero for a login seen on
    only one day. ``trait`` and ``value`` identify the most anomalous feature and its value.
    """
    counts, metrics = materialize_measured(
        _count_feature_values(history), events=expr("sum(if(trait = 'hour', times, 0))")
    )
    login_day_cols = ["login", "day", "events", "usual_events"]
    sample_weight = "sqrt(events / (events + usual_events) * usual_events)"
    daily_scores = (
        _compute_surprisal(counts, metrics["events"] or 1)
        .groupBy(*login_day_cols, "trait")
        .agg(
            expr("sum(CAST(bits AS DECIMAL(18,4))) AS bits"),
            expr("max(struct(bits, value)).value AS value"),
        )
        .withColumn(
            "usual_bits",
            F.sum("bits").over(Window.partitionBy("login", "trait")) - col("bits"),
        )
        .withColumn(
            "excess",
            expr(
                "nvl(double(bits) / events - try_divide(double(usual_bits), usual_events), 0)"
            ),
        )
        .withColumn(
            "departure", expr(f"CAST(excess * {sample_weight} AS DECIMAL(18,4))")
        )
        .groupBy(*login_day_cols)
        .agg(
            expr("double(sum(departure)) AS score"),
            expr("max(struct(departure, trait, value)) AS oddest"),
        )
        .select(*login_day_cols, "score", "oddest.trait", "oddest.value")
    )
    ranked = number_rows(
        daily_scores, [], [-col("score"), col("login"), col("day")], "anomaly_rank"
    )
    return ranked.select("anomaly_rank", *daily_scores.columns)
