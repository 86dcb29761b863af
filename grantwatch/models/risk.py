"""Predict the probability of action failures and grant revocations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from grantwatch.functions.text import fold
from grantwatch.models.odds import Factor, OddsModel
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.versions import collect_versions_by_key
from grantwatch.plans.events import filter_user_events
from grantwatch.plans.snapshots import GRANT_HASH
from grantwatch.tables import DATABASE_GRANT_COLUMNS
from grantwatch.workspace import materialize


def predict_failure_risk(events: DataFrame, capture: int) -> DataFrame:
    """Predict the failure probability of each user event in ``capture``, training only on earlier captures.

    A failure with a low predicted probability is not explained by historical patterns.
    """
    login = fold("session_server_principal_name")
    factors = [
        Factor(col("action_id"), caution=0.5),
        Factor(login, caution=2),
        Factor(struct("action_id", "class_type"), caution=10),
        Factor(col("instance_id"), caution=50),
    ]
    user_events = filter_user_events(events)
    model = OddsModel(
        user_events.filter(f"capture < {capture}"), ~col("succeeded"), factors
    )
    scored = model.score(
        user_events.filter(f"capture = {capture}"), "failure_probability"
    )
    return scored.select(
        "instance_id",
        "event_time",
        "session_id",
        "action_id",
        "succeeded",
        "failure_probability",
    )


def build_revocation_examples(snapshots: DataFrame) -> DataFrame:
    """Label each grant with whether it was ``revoked`` by the next snapshot.

    Principals missing from the next snapshot are excluded: they lose all their grants at once, which says nothing
    about any individual grant. ``tenure`` does not use later snapshots.
    """
    principal_keys = ["instance_id", "_database", "_principal"]
    grant_keys = [col("instance_id"), *map(fold, DATABASE_GRANT_COLUMNS)]
    if GRANT_HASH in snapshots.columns:
        grant_keys.append(col(GRANT_HASH))
    grant_history = materialize(
        snapshots.withColumns(
            {
                "_grant_snaps": collect_versions_by_key(
                    snapshots, grant_keys, "id_snap"
                ),
                "_database": fold("database_name"),
                "_principal": fold("principal_name"),
            }
        )
    )
    principal_history = grant_history.groupBy(*principal_keys).agg(
        expr("collect_set(id_snap) AS _holder_snaps")
    )
    tenure = (
        "CASE WHEN array_contains(_grant_snaps, id_snap - 1) THEN 'kept'"
        " WHEN array_contains(_holder_snaps, id_snap - 1) THEN 'added' ELSE 'initial' END AS tenure"
    )
    return (
        join_dimension(grant_history, principal_history, principal_keys)
        .filter("array_contains(_holder_snaps, id_snap + 1)")
        .selectExpr(
            *snapshots.columns,
            tenure,
            "NOT array_contains(_grant_snaps, id_snap + 1) AS revoked",
        )
    )


def predict_revocation_risk(snapshots: DataFrame, id_snap: int) -> DataFrame:
    """Return one snapshot's grants with their revocation probability and the actual outcome in the next snapshot.

    The model is trained on earlier snapshots, so the probability does not depend on data after ``id_snap``.
    """
    factors = [
        Factor(fold("permission_name"), caution=1),
        Factor(col("tenure"), caution=2),
        Factor(fold("principal_name"), caution=5),
    ]
    examples = build_revocation_examples(snapshots)
    model = OddsModel(examples.filter(f"id_snap < {id_snap}"), col("revoked"), factors)
    scored = model.score(examples.filter(f"id_snap = {id_snap}"), "revoke_probability")
    return scored.select(
        "instance_id", *DATABASE_GRANT_COLUMNS, "revoked", "revoke_probability"
    )
