"""Forecast each instance's daily audit volume one week ahead from its weekly level and day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, date_add, datediff, expr, lit, posexplode

from grantwatch.functions.times import day_of
from grantwatch.workspace import materialize_measured

_DAYS = range(7)

# Weights of the training weeks, most recent first.
_WEEK_WEIGHTS = (4, 3, 2, 2)

# Event count at which an instance's own seasonality and the fleet-wide prior have equal weight.
_SEASONALITY_PRIOR_EVENTS = 2000


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count raw records per instance and day."""
    return events.groupBy("instance_id", day_of("event_time").alias("day")).agg(
        expr("count(*) AS events")
    )


def _sum_by_condition(conditions: list[str], output_col: str) -> Column:
    """Build an aggregate expression that returns an array with one event total per condition."""
    return array(
        *(expr(f"sum(if({condition}, events, 0))") for condition in conditions)
    ).alias(output_col)


def forecast_week(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Return a seven-day ``forecast``, trained only on the preceding weeks, alongside the actual ``events``.

    Weeks with no events are outages or predate the instance, so they do not lower its level. An instance with no
    events in the latest training week gets a forecast of zero.
    """
    weeks = range(len(_WEEK_WEIGHTS))
    instance_totals = (
        daily_counts.withColumn("offset", datediff("day", lit(start_date)))
        .filter(f"offset BETWEEN {-7 * len(weeks)} AND 6")
        .groupBy("instance_id")
        .agg(
            expr("sum(if(offset < 0, events, 0)) AS total"),
            _sum_by_condition(
                [f"floor(offset / 7) = {-1 - week}" for week in weeks], "by_week"
            ),
            _sum_by_condition(
                [f"offset < 0 AND pmod(offset, 7) = {day}" for day in _DAYS],
                "by_weekday",
            ),
            _sum_by_condition([f"offset = {day}" for day in _DAYS], "actual"),
        )
        .filter("total > 0")
    )
    # Cap each instance's weight so that high-volume instances do not dominate the fleet-wide seasonality.
    weekday_weight_exprs = (
        f"nvl(sum(CAST(by_weekday[{day}] / greatest(total, {_SEASONALITY_PRIOR_EVENTS}) AS DECIMAL(18,12))), 0)"
        for day in _DAYS
    )
    fleet_weights = instance_totals.selectExpr(*weekday_weight_exprs).collect()[0]
    fleet_shares = lit(
        [float(weight / (sum(fleet_weights) or 1)) for weight in fleet_weights]
    )
    weighted_sum = " + ".join(
        f"{weight} * by_week[{week}]" for week, weight in enumerate(_WEEK_WEIGHTS)
    )
    total_weight = " + ".join(
        f"{weight} * sign(by_week[{week}])" for week, weight in enumerate(_WEEK_WEIGHTS)
    )
    weekly_level = f"sign(by_week[0]) * ({weighted_sum}) / ({total_weight})"
    weekday_share = f"(by_weekday[offset] + {_SEASONALITY_PRIOR_EVENTS} * fleet_share) / (total + {_SEASONALITY_PRIOR_EVENTS})"
    return (
        instance_totals.select(
            "*", posexplode(fleet_shares).alias("offset", "fleet_share")
        )
        .withColumn("day", date_add(lit(start_date), "offset"))
        .selectExpr(
            "instance_id",
            "day",
            "actual[offset] AS events",
            f"{weekly_level} * {weekday_share} AS forecast",
        )
    )


def forecast_latest_week(events: DataFrame) -> DataFrame:
    """Backtest the forecast on the last seven days of the log, holding them out from training."""
    daily_counts, metrics = materialize_measured(
        count_daily_events(events), last_day=expr("nvl(max(unix_date(day)), 0)")
    )
    return forecast_week(
        daily_counts, date(1970, 1, 1) + timedelta(days=metrics["last_day"] - 6)
    )
