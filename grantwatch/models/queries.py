"""Entry points that train and apply the models on a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from grantwatch.models import behaviour, forecast, profiles, risk
from grantwatch.plans.fleet import Fleet
from grantwatch.sources.exports import get_latest_capture


def failure_risk_model(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Score the latest capture's events by failure probability to highlight unexpected failures."""
    events = Fleet(spark, exports_dir).events()
    return risk.predict_failure_risk(events, get_latest_capture(events))


def revocation_model(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the previous snapshot's database grants with their revocation probability and actual outcome."""
    fleet = Fleet(spark, exports_dir)
    return risk.predict_revocation_risk(
        fleet.database_snapshots(by_grant=True), fleet.last_database_capture - 1
    )


def role_mining(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cluster database principals by their grants to propose a few standard access profiles."""
    fleet = Fleet(spark, exports_dir)
    return profiles.build_access_profiles(
        fleet.folded_database_snapshots(fleet.last_database_capture)
    )


def event_volume_forecast(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each instance's forecast and actual daily audit volume to show where rolling files could overflow."""
    return forecast.forecast_latest_week(Fleet(spark, exports_dir).events())


def behaviour_anomalies(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Rank login-days by how far they deviate from the login's usual hours, actions, instances and targets."""
    return behaviour.rank_behaviour_anomalies(Fleet(spark, exports_dir).history())
