"""Tests for detection boundary conditions and for analyses with no exact SQL equivalent."""

from collections import Counter
from math import ceil

from pyspark.sql.functions import expr

from grantwatch.analytics import (
    activity,
    attribution,
    detections,
    quality,
    reach,
    reviews,
    statements,
)
from grantwatch.functions.times import WEEKLY
from grantwatch.tables import DATABASE, SERVER
from tests.support import (
    NOON,
    ONE_MICROSECOND,
    to_multiset,
    database_changes,
    events,
    make_export_df,
    make_df,
    history,
    after_noon,
    make_principal,
    rows,
    values,
)


def grants(spark, records):
    return make_df(
        spark,
        DATABASE.snapshots.schema,
        [{"principal_name": "user"} | record for record in records],
    )


def test_failure_burst_window_is_inclusive_and_deduplicates_events(spark):
    def make_failures(login, *times):
        return [
            {
                "session_server_principal_name": login,
                "succeeded": False,
                "event_time": time,
            }
            for time in times
        ]

    initial_times = [after_noon(minutes=minutes) for minutes in (0, 1, 2, 3)]
    history_df = history(
        spark,
        *make_failures(
            "Ann",
            *initial_times,
            after_noon(minutes=10),
            after_noon(minutes=11),
            after_noon(hours=5),
        ),
        *make_failures(
            "bob",
            *initial_times,
            *initial_times,
            after_noon(minutes=10) + ONE_MICROSECOND,
        ),
    )
    assert rows(detections.detect_failure_bursts(history_df)) == to_multiset(
        [(1, "ann", 5, after_noon(minutes=10), 7)]
    )


def test_impersonation_event_covers_next_24_hours_of_same_session(spark):
    impersonations_df = events(spark, *[{"target_server_principal_name": "Root"}] * 2)
    impersonated_at = NOON + WEEKLY.utc_offset
    times = [
        impersonated_at - ONE_MICROSECOND,
        impersonated_at,
        after_noon(hours=26),
        after_noon(hours=26) + ONE_MICROSECOND,
    ]
    root_events = [
        {"server_principal_name": "root", "event_time": time} for time in times
    ]
    history_df = history(
        spark,
        *root_events,
        root_events[1] | {"session_id": 99},
        {"server_principal_name": "CY "},
    )
    assert rows(
        detections.detect_impersonated_activity(history_df, impersonations_df)
    ) == to_multiset([(1, "cy", "root", 5, 2, times[-1])])


def test_transient_memberships_exclude_those_visible_to_a_run(spark):
    def make_membership_event(login, action, time):
        return {
            "target_server_principal_name": login,
            "object_name": "Admin",
            "action_name": action,
            "event_time": time,
        }

    add = "ADD MEMBER"
    drop = "DROP MEMBER"
    run_time = WEEKLY.time_of(1)
    history_df = history(
        spark,
        *(
            make_membership_event("ann", action, after_noon(seconds=s))
            for action, s in [(add, 0), (drop, 0), (add, 1), (drop, 9.9), (drop, 20)]
        ),
        *(
            make_membership_event("seen", action, time)
            for action, time in [(add, run_time - ONE_MICROSECOND), (drop, run_time)]
        ),
        *(
            make_membership_event("just after", action, time)
            for action, time in [(add, run_time), (drop, run_time + ONE_MICROSECOND)]
        ),
        make_membership_event("stays", add, NOON),
    )
    actual = rows(
        detections.detect_transient_memberships(history_df), "member", "held_seconds"
    )
    assert actual == to_multiset([("ann", 9), ("ann", 8), ("just after", 0)])


def test_server_change_is_attributed_to_latest_matching_event_in_run_window(spark):
    def make_grant_event(actor, time, **columns):
        defaults = {
            "target_server_principal_name": "ANN",
            "statement": "Grant Connect to ann",
        }
        return (
            defaults
            | {"session_server_principal_name": actor, "event_time": time}
            | columns
        )

    start, end = WEEKLY.time_of(1), WEEKLY.time_of(2)
    history_df = history(
        spark,
        *(make_grant_event("outside", time) for time in (start - ONE_MICROSECOND, end)),
        make_grant_event("first", start),
        *(
            make_grant_event(actor, end - ONE_MICROSECOND)
            for actor in (None, "Zed", "Max")
        ),
        make_grant_event("failed", end - ONE_MICROSECOND, succeeded=False),
    )
    changes_df = make_df(
        spark,
        SERVER.change_log.schema,
        [{"run_id": 2, "login_name": name} for name in ("ann", "bob", None)],
    )
    attributed_df = attribution.attribute_server_changes(changes_df, history_df)
    assert rows(attributed_df, "login_name", "evidence", "actor") == to_multiset(
        [("ann", 4, "max"), ("bob", 0, None)]
    )


def test_database_change_attribution_requires_matching_database_grantee_and_permission(
    spark,
):
    base_event = {"event_time": WEEKLY.time_of(1)}
    history_df = history(
        spark,
        base_event | {"statement": "GRANT CONNECT TO [Ann]", "database_name": "SALES "},
        base_event | {"statement": "GRANT CONNECT TO [bob]", "database_name": "other"},
        base_event | {"statement": "GRANT ALTER TO [bob]"},
    )
    changes_df = database_changes(
        spark, {}, {"principal_name": "bob"}, {"principal_name": "%"}
    )
    attributed_df = attribution.attribute_database_changes(changes_df, history_df)
    assert rows(attributed_df, "principal_name", "actor") == to_multiset(
        [("ann", "cy"), ("bob", None), ("%", None)]
    )
    assert values(
        attribution.find_unaudited_database_changes(changes_df, history_df),
        "principal_name",
    ) == ["%", "bob"]


def test_activity_is_flagged_only_when_login_is_disabled_in_both_surrounding_runs(
    spark,
):
    disabled_flags = {
        "cy": (True, True),
        "enabled": (True, False),
        "dropped": (True,),
        "unknown": (None, None),
    }
    logins = [
        make_principal(1, name.upper(), capture=capture, is_disabled=flag)
        for name, flags in disabled_flags.items()
        for capture, flag in enumerate(flags, 1)
    ]
    times = [
        WEEKLY.time_of(run_id) - offset
        for run_id in (1, 2)
        for offset in (ONE_MICROSECOND, 0 * ONE_MICROSECOND)
    ]
    history_df = history(
        spark,
        *(
            {"session_server_principal_name": name, "event_time": t}
            for name in disabled_flags
            for t in times
        ),
    )
    flagged_df = attribution.find_disabled_login_activity(
        make_export_df(spark, "server_principals", logins), history_df
    )
    assert rows(flagged_df) == to_multiset([(1, 2, "cy", 2, times[1], times[2])])


def test_export_is_incomplete_below_half_of_previous_row_count(spark):
    def make_table(*row_counts):
        records = [
            (instance_id, capture)
            for instance_id, counts in enumerate(row_counts)
            for capture in (1, 2)
            for _ in range(counts[capture - 1])
        ]
        return make_df(spark, "instance_id long, capture int", records)

    tables = {
        "a": make_table((4, 2), (5, 2), (1, 0), (1, 0), (0, 3)),
        "b": make_table((1, 1), (1, 1), (1, 1)),
    }
    actual = rows(
        quality.find_incomplete_exports(tables, last_capture=2),
        "instance_id",
        "source_table",
        "finding",
    )
    assert actual == to_multiset(
        [(1, "a", "shrunk"), (2, "a", "missing"), (3, "a", "instance_absent")]
    )


def test_fragments_are_reassembled_in_order_and_gaps_are_flagged(spark):
    fragments = [
        (51, 2, "b "),
        (51, 1, "a"),
        (51, 2, "b "),
        (51, 3, None),
        (52, 1, "x"),
        (52, 10, "z"),
        (53, 1, "whole"),
    ]
    events_df = events(
        spark,
        *(
            dict(zip(("session_id", "sequence_number", "statement"), fragment))
            for fragment in fragments
        ),
    )
    actual = rows(
        statements.reassemble_statements(events_df),
        "session_id",
        "fragments",
        "complete",
        "statement",
    )
    assert actual == to_multiset([(51, 3, True, "ab "), (52, 2, False, "xz")])


def test_templates_mask_from_left_to_right(spark):
    texts = [" GRANT\t[a'\nb]12 TO 'x[y'\r\n", "it's [open ٣", "[" + "x" * 50_000 + "]"]
    templates = values(
        statements.summarize_statement_templates(
            history(spark, *({"statement": text} for text in texts))
        ),
        "template",
    )
    assert templates == ["?", "grant ?? to ?", "it's [open ٣"]


def test_similar_logins_are_paired_unless_unnamed_or_below_min_grants(any_spark):
    permissions_by_login = {
        "a": "1234",
        "B": "1234",
        "c": "1234",
        "d": "12345",
        "e": "123456",
        "f": "12",
        "g": "12",
        "N/A": "1234",
    }
    snapshot_df = grants(
        any_spark,
        [
            {"login_name": login, "permission_name": p}
            for login in permissions_by_login
            for p in permissions_by_login[login]
        ],
    )
    assert rows(reviews.find_similar_logins(snapshot_df)) == to_multiset(
        [
            *((a, b, 4, 1.0) for a, b in ("ab", "ac", "bc")),
            *((a, "d", 4, 0.8) for a in "abc"),
            ("d", "e", 5, 5 / 6),
        ]
    )


def test_instances_are_clustered_only_by_enabled_sql_logins(any_spark):
    logins = [
        *(
            make_principal(1, sid, instance_id=instance_id)
            for sid, instance_ids in {"a": (9, 4), "b": (4, 7)}.items()
            for instance_id in instance_ids
        ),
        make_principal(2, "b", instance_id=8, is_disabled=None),
        make_principal(1, "a", instance_id=1, is_disabled=True),
        make_principal(1, "a", instance_id=2, type_desc="WINDOWS_LOGIN"),
        make_principal(1, "A", instance_id=3),
        *(
            make_principal(3, "no sid", instance_id=instance_id, sid=None)
            for instance_id in (1, 2)
        ),
    ]
    clusters_df = reach.cluster_instances_by_shared_logins(
        make_export_df(any_spark, "server_principals", logins)
    )
    assert rows(clusters_df) == to_multiset(
        [*((n, n, 1) for n in (1, 2, 3)), *((n, 4, 4) for n in (4, 7, 8, 9))]
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(
    spark, spark_as_if_huge
):
    stratum_sizes = {1: 1, 2: 20, 3: 21, 4: 60, 5: 2000}
    records = [
        {
            "instance_id": instance_id,
            "login_name": f"{i:04}",
            "permission_type": ["ROLE", "role "][i % 2],
        }
        for instance_id, size in stratum_sizes.items()
        for i in range(size)
    ]
    sample = reviews.sample_grants_for_review(grants(spark, records)).collect()
    sample_sizes = Counter((row.instance_id, row.stratum_rows) for row in set(sample))
    assert sample_sizes == {
        (instance_id, size): ceil(size / 20)
        for instance_id, size in stratum_sizes.items()
    }
    assert 30 <= sum(row.login_name >= "1000" for row in sample) <= 70
    assert rows(
        reviews.sample_grants_for_review(grants(spark_as_if_huge, records[::-1]))
    ) == to_multiset(sample)
    assert rows(
        reviews.sample_grants_for_review(grants(spark, records), seed=1)
    ) != to_multiset(sample)


def test_quantiles_are_observed_counts_within_rank_tolerance(spark):
    grant_counts = {f"login{i}": 1 + i**3 // 200_000 for i in range(300)}
    records = [
        {"login_name": login, "permission_name": str(n)}
        for login, count in grant_counts.items()
        for n in range(count)
    ]
    quantiles = reviews.compute_grant_count_quantiles(
        grants(spark, [*records, *[{"login_name": "N/A"}] * 500])
    ).collect()
    assert [(row.percent, row.logins) for row in quantiles] == [
        (50, 300),
        (90, 300),
        (99, 300),
        (100, 300),
    ]
    assert quantiles[-1].grants == max(grant_counts.values())
    for row in quantiles:
        assert row.grants in grant_counts.values()
        assert sum(count < row.grants for count in grant_counts.values()) <= 3 * (
            row.percent + 0.5
        )
        assert sum(count <= row.grants for count in grant_counts.values()) >= 3 * (
            row.percent - 0.5
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(0, 120_000, 1, 5).select(
        expr(
            "TIMESTAMP_NTZ '2024-03-30 23:30:00' + make_dt_interval(id DIV 60000) AS event_time"
        ),
        expr(
            "concat(if(id % 3 = 0, 'U', 'u'), id % 40000) AS session_server_principal_name"
        ),
        expr("if(id < 5, repeat(' ', id), NULL) AS target_server_principal_name"),
    )
    estimates = activity.approx_distinct_actors(events_df).orderBy("day").collect()
    assert [(str(row.day), row.events, row.targets) for row in estimates] == [
        ("None", 120_000, 1),
        ("2024-03-30", 60_000, 1),
        ("2024-03-31", 60_000, 0),
    ]
    assert all(abs(row.actors - 40_000) <= 2_000 for row in estimates)
    assert rows(
        activity.approx_distinct_actors(events_df.union(events_df)), "day", "actors"
    ) == to_multiset((r.day, r.actors) for r in estimates)


def test_finds_frequent_statements_in_long_tailed_data(any_spark):
    counts = {"hot": 70_000, "": 1_000, "just frequent": 400, "just rare": 199}
    repeated_records = [
        {"statement": text.upper() + " \r\n"}
        for text, count in counts.items()
        for _ in range(count)
    ]
    long_tail_df = any_spark.range(200_000 - len(repeated_records)).selectExpr(
        "string(id) AS statement", "1 AS sequence_number"
    )
    ignored_records = [
        {"statement": None},
        {"statement": "fragment", "sequence_number": 2},
    ] * 1_000
    events_df = make_df(
        any_spark,
        "statement string, sequence_number int",
        repeated_records + ignored_records,
    ).union(long_tail_df)
    estimates = dict(statements.find_frequent_statements(events_df).collect())
    assert set(estimates) == {"hot", "", "just frequent"}
    assert all(
        abs(estimate - counts[text]) <= 200 for text, estimate in estimates.items()
    )
    assert rows(
        statements.find_frequent_statements(events(any_spark, {"statement": "only"}))
    ) == to_multiset([("only", 1)])
