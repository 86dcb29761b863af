"""Test the models against simple baselines on held-out data, and on small synthetic datasets."""

import random
from collections import defaultdict
from datetime import timedelta
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import expr
from grantwatch.models import queries
from grantwatch.models.behaviour import rank_behaviour_anomalies
from grantwatch.models.forecast import forecast_latest_week
from grantwatch.models.profiles import build_access_profiles, refill_empty_profiles
from grantwatch.models.risk import predict_failure_risk, predict_revocation_risk
from grantwatch.tables import DATABASE
from tests.support import (
    to_multiset,
    events,
    make_df,
    history,
    after_noon,
    rows,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def log_loss(predictions):
    return -np.mean([log(prob if label else 1 - prob) for prob, label in predictions])


def area_under_curve(predictions):
    positive = np.array([prob for prob, label in predictions if label])[:, None]
    negative = np.array([prob for prob, label in predictions if not label])
    return np.mean((positive > negative) + 0.5 * (positive == negative))


def make_database_snapshots_df(spark, records):
    snapshot_rows = [
        dict(
            zip(("id_snap", "principal_name", "permission_name"), record),
            login_name="N/A",
        )
        for record in records
    ]
    return make_df(spark, DATABASE.snapshots.schema, snapshot_rows)


def test_failure_risk_beats_per_action_baseline_on_latest_capture(spark, sample):
    _, failure_rates = run_sql(
        sample,
        "SELECT action_id, (count(*) FILTER (NOT succeeded) + 1) / (count(*) + 2) FROM audit_events"
        " WHERE session_id > 50 AND sequence_number = 1 AND capture < (SELECT max(capture) FROM audit_events)"
        " GROUP BY action_id",
    )
    predictions = queries.failure_risk_model(spark, sample).collect()
    baseline_loss = log_loss(
        (dict(failure_rates).get(row.action_id, 0.5), not row.succeeded)
        for row in predictions
    )
    assert len(predictions) > 1000
    assert (
        log_loss((row.failure_probability, not row.succeeded) for row in predictions)
        < baseline_loss
    )


def test_failure_risk_avoids_label_leakage_and_handles_unseen_values(any_spark):
    train_events = [
        {"action_id": "risky", "succeeded": n % 2 == 0} for n in range(40)
    ] + [{"action_id": "safe"}] * 40
    holdout_events = [
        {
            "capture": 2,
            "action_id": action,
            "succeeded": succeeded,
            "session_server_principal_name": None,
        }
        for action in ("risky", "safe", "unseen", None)
        for succeeded in (True, False)
    ]
    predictions_df = predict_failure_risk(
        events(any_spark, *train_events, *holdout_events), capture=2
    )
    prediction_counts = rows(predictions_df, "action_id", "failure_probability")
    assert set(prediction_counts.values()) == {2}
    probabilities = dict(prediction_counts.keys())
    assert (
        0
        < probabilities["safe"]
        < probabilities["unseen"]
        == probabilities[None]
        < probabilities["risky"]
        < 1
    )


def test_failure_probability_is_one_half_without_training_data(spark):
    assert values(
        predict_failure_risk(events(spark, {}), capture=1), "failure_probability"
    ) == [0.5]


def test_revocation_risk_avoids_leakage_from_next_snapshot(spark):
    past_rows = [(snap, user, "connect") for snap in (1, 2) for user in "abc"] + [
        (1, "a", "alter"),
        (2, "b", "alter"),
    ]
    next_snapshots = [
        [(3, "a", "connect"), (3, "b", "connect")],
        [(3, "a", "other"), (3, "B ", "ALTER")],
    ]
    first_df, second_df = (
        predict_revocation_risk(
            make_database_snapshots_df(spark, past_rows + next_rows), id_snap=2
        )
        for next_rows in next_snapshots
    )
    score_columns = ("principal_name", "permission_name", "revoke_probability")
    assert rows(first_df, *score_columns) == rows(second_df, *score_columns)
    assert rows(first_df.filter("revoked"), *score_columns[:2]) == to_multiset(
        [("b", "alter")]
    )
    assert rows(second_df.filter("revoked"), *score_columns[:2]) == to_multiset(
        [("a", "connect"), ("b", "connect")]
    )


def test_profile_clustering_converges_and_is_independent_of_query_plan(
    spark, spark_as_if_huge
):
    rng = random.Random(7)
    base_sets = [rng.sample(range(14), rng.randrange(1, 7)) for _ in range(11)]
    user_permissions = {
        f"user{n}": {*rng.choice(base_sets), *rng.sample(range(14), rng.randrange(2))}
        for n in range(200)
    }
    records = [
        (1, user, str(item))
        for user, items in user_permissions.items()
        for item in items
    ]
    result = build_access_profiles(make_database_snapshots_df(spark, records)).collect()

    vectors = np.array(
        [
            [item in user_permissions[row.principal_name] for item in range(14)]
            for row in result
        ],
        dtype=float,
    )
    profiles = np.array([row.profile for row in result])
    assert len(result) == len(user_permissions) and set(profiles) == set(range(8))
    distances = np.stack(
        [
            ((vectors - vectors[profiles == p].mean(axis=0)) ** 2).sum(axis=1)
            for p in range(8)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(result)), profiles]
    assert [row.distance for row in result] == pytest.approx(assigned_distances)
    assert [row.grants for row in result] == list(vectors.sum(axis=1))
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert rows(
        build_access_profiles(
            make_database_snapshots_df(spark_as_if_huge, records[::-1])
        )
    ) == to_multiset(result)


def test_few_distinct_permission_sets_get_one_profile_each(spark):
    profiles_df = build_access_profiles(
        make_database_snapshots_df(
            spark, [(1, "a", "x"), (1, "b", "X "), (1, "c", "x"), (1, "c", "y")]
        )
    )
    assert rows(profiles_df, "principal_name", "profile", "distance") == to_multiset(
        [("a", 0, 0.0), ("b", 0, 0.0), ("c", 1, 0.0)]
    )


def test_empty_profile_is_refilled_with_farthest_set_without_emptying_another(spark):
    sets_df = make_df(
        spark,
        "id long, profile int, copies long, distances array<double>",
        [(1, 0, 9, [5.0]), (2, 2, 1, [1.0]), (3, 2, 2, [2.0])],
    )
    refilled_df, profile_sizes = refill_empty_profiles(
        sets_df.withColumn("set_id", expr("struct(id AS high, -id AS low)")), [9, 0, 3]
    )
    assert (rows(refilled_df, "id", "profile"), profile_sizes) == (
        to_multiset([(1, 0), (2, 2), (3, 1)]),
        [9, 2, 1],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    _, daily_counts = run_sql(
        sample,
        "SELECT instance_id, event_time::DATE, count(*) FROM audit_events GROUP BY ALL",
    )
    counts = defaultdict(
        int, {(instance, day): count for instance, day, count in daily_counts}
    )
    forecasts = queries.event_volume_forecast(spark, sample).collect()
    assert len(forecasts) > 100 and all(
        row.events == counts[row.instance_id, row.day] for row in forecasts
    )
    naive_error = sum(
        abs(row.events - counts[row.instance_id, row.day - timedelta(days=7)])
        for row in forecasts
    )
    assert sum(abs(row.events - row.forecast) for row in forecasts) < naive_error


def test_forecast_learns_weekly_seasonality_from_prior_weeks_only(spark):
    weekly_pattern = [4, 4, 4, 4, 4, 1, 0]
    baseline_events = [
        {"event_time": after_noon(days=day)}
        for day in range(28)
        for _ in range(weekly_pattern[day % 7])
    ]
    spike_events = [{"event_time": after_noon(days=34)}] * 50
    new_instance_event = {"instance_id": 2, "event_time": after_noon(days=28)}
    out_of_window_event = {"instance_id": 3, "event_time": after_noon(days=-1)}
    forecasts = (
        forecast_latest_week(
            events(
                spark,
                *baseline_events,
                *spike_events,
                new_instance_event,
                out_of_window_event,
            )
        )
        .orderBy("day")
        .collect()
    )
    assert [(row.instance_id, row.events) for row in forecasts] == [(1, 0)] * 6 + [
        (1, 50)
    ]
    assert [row.forecast for row in forecasts] == pytest.approx(weekly_pattern)


def test_day_deviating_from_login_baseline_ranks_first(any_spark):
    def make_event(login, day, hour=0, **columns):
        return {
            "session_server_principal_name": login,
            "event_time": after_noon(days=day, hours=hour),
        } | columns

    baseline_events = [
        make_event(login, day, hour)
        for login in ("ann", "bob")
        for day in range(10)
        for hour in range(3)
    ]
    high_variance_events = [
        make_event("roamer", day, -day, instance_id=100 + 3 * day + n)
        for day in range(10)
        for n in range(3)
    ]
    anomalous_events = [make_event("ANN ", 10, -9, instance_id=7)] * 3
    ranked_df = rank_behaviour_anomalies(
        history(
            any_spark,
            *baseline_events,
            *high_variance_events,
            *anomalous_events,
            make_event("once", 0),
            make_event(None, 0),
        )
    )
    days = ranked_df.orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in days] == list(range(1, 33))
    assert (days[0].login, days[0].day, days[0].events, days[0].usual_events) == (
        "ann",
        after_noon(days=10).date(),
        3,
        30,
    )
    assert (days[0].trait, days[0].value) == ("instance", "7")
    assert days[0].score > 5 * days[1].score
    assert [row.score for row in days if row.login == "once"] == [0]
