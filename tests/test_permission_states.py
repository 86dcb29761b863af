"""Test features of the extended exports: state changes, overridden grants, escalations, outages and reconciliation."""

from datetime import datetime, timedelta

from grantwatch.analytics.denials import find_overridden_grants
from grantwatch.analytics.outages import join_overlapping_changes, find_outages
from grantwatch.analytics.privileges import find_escalation_paths
from grantwatch.analytics.queries import object_permission_reconciliation
from grantwatch.cli import main
from grantwatch.tables import STATE_CHANGE_LOG
from tests.support import (
    ONE_MICROSECOND,
    to_multiset,
    make_catalog,
    database_changes,
    make_export_df,
    make_df,
    after_noon,
    make_membership,
    make_permission,
    make_principal,
    rows,
    write_exports,
)


def make_permission_state(
    grantee_id, state_desc, *securable_path, name="SELECT", **columns
):
    securable = dict(zip(("schema_name", "object_name", "column_name"), securable_path))
    class_desc = ("DATABASE", "SCHEMA", "OBJECT_OR_COLUMN", "OBJECT_OR_COLUMN")[
        len(securable_path)
    ]
    return (
        make_permission(grantee_id, name, state_desc=state_desc, class_desc=class_desc)
        | securable
        | columns
    )


def test_logs_change_only_when_highest_precedence_state_differs_in_next_capture(
    spark, store, tmp_path
):
    states = [
        *(
            make_permission_state(1, "GRANT", "s"),
            make_permission_state(1, "GRANT", "S ", capture=2),
            make_permission_state(1, "DENY", "s", capture=2),
        ),
        *(
            make_permission_state(1, "GRANT", "gap"),
            make_permission_state(1, "DENY", "gap", capture=3),
            make_permission_state(1, "deny", "gap", capture=2),
        ),
        *(
            make_permission_state(9, "GRANT", capture=2),
            make_permission_state(9, "GRANT_WITH_GRANT_OPTION", capture=3),
        ),
    ]
    users = [
        make_principal(1, "ann", capture=2),
        make_principal(1, "Ann", capture=2, database_name="SALES"),
    ]
    exports_dir = write_exports(
        tmp_path / "exports",
        database_permission_states=states,
        database_principals=users,
    )
    for _ in range(2):
        main(["states", "--exports", exports_dir, "--store", store.root], spark)
    assert rows(
        store.read(STATE_CHANGE_LOG),
        "run_id",
        "schema_name",
        "principal_name",
        "new_state",
    ) == to_multiset(
        [(2, "s", "Ann", "DENY"), (3, None, None, "GRANT_WITH_GRANT_OPTION")]
    )


def test_deny_overrides_grants_in_scope_for_principals_with_both(any_spark):
    principals = [
        make_principal(principal_id, name)
        for principal_id, name in enumerate(["ann", "bob", "readers", "barred"], 1)
    ]
    catalog = make_catalog(
        any_spark,
        "database",
        principals,
        [
            make_membership(1, 3),
            make_membership(2, 3),
            make_membership(1, 4),
            make_membership(4, 1),
        ],
    )
    states = [
        *(
            make_permission_state(3, "GRANT", "hr", "pay"),
            make_permission_state(3, "GRANT", "shop", "items"),
            make_permission_state(3, "GRANT", "hr", name="ALTER"),
        ),
        *(
            make_permission_state(4, "DENY", "HR "),
            make_permission_state(2, "DENY", "shop", "items", "cost"),
            make_permission_state(404, "DENY"),
            make_permission_state(404, "GRANT"),
        ),
    ]
    overridden_df = find_overridden_grants(
        catalog, make_export_df(any_spark, "database_permission_states", states * 2)
    )
    assert rows(
        overridden_df,
        "principal_name",
        "object_name",
        "granted_through",
        "denied_through",
    ) == to_multiset([("ann", "pay", 3, 4), ("barred", "pay", 3, 4)])


def test_escalation_path_prefers_fewest_impersonations_then_lowest_target_id(any_spark):
    def make_impersonation(grantee_id, login, state_desc="GRANT"):
        return make_permission_state(
            grantee_id,
            state_desc,
            name="IMPERSONATE",
            class_desc="SERVER_PRINCIPAL",
            object_name=login,
        )

    logins = [
        make_principal(principal_id, name)
        for principal_id, name in enumerate(
            ["boss", "owner", "aide", "temp", "guest"], 1
        )
    ]
    roles = [
        make_principal(10, "SysAdmin", type_desc="SERVER_ROLE"),
        make_principal(11, "helpers", type_desc="SERVER_ROLE"),
    ]
    states = [
        make_permission_state(2, "GRANT", name="CONTROL SERVER"),
        *(
            make_impersonation(1, "owner"),
            make_impersonation(3, "owner"),
            make_impersonation(11, "BOSS "),
            make_impersonation(3, "temp"),
        ),
        *(
            make_impersonation(4, "aide"),
            make_impersonation(5, "boss", "DENY"),
            make_impersonation(5, "nobody"),
        ),
    ]
    catalog = make_catalog(
        any_spark,
        "server",
        logins + roles,
        [make_membership(1, 10), make_membership(3, 11)],
    )
    paths_df = find_escalation_paths(
        catalog, make_export_df(any_spark, "server_permission_states", states)
    )
    assert rows(paths_df, "name", "impersonations", "first_target_id") == to_multiset(
        [("aide", 1, 1), ("temp", 2, 3)]
    )


def test_outage_spans_first_off_event_to_next_on_event(any_spark):
    def make_switch_event(hours, new_state, login="cy", **columns):
        return dict(
            event_time=after_noon(hours=hours),
            new_state=new_state,
            session_server_principal_name=login,
            **columns
        )

    switch_events = [
        *(
            make_switch_event(0, "ON"),
            make_switch_event(1, "OFF", succeeded=False),
            make_switch_event(1, "off"),
            make_switch_event(2, "OFF", None),
        ),
        *(
            make_switch_event(2, "OFF", "dee"),
            make_switch_event(3, "OFF", "ann"),
            make_switch_event(4, "ON"),
            make_switch_event(4, "OFF"),
        ),
        *(
            make_switch_event(5, "ON"),
            make_switch_event(5, "OFF"),
            make_switch_event(6, "OFF", None),
        ),
    ]
    assert rows(
        find_outages(make_export_df(any_spark, "audit_switches", switch_events)).drop(
            "instance_id"
        )
    ) == to_multiset(
        [
            (after_noon(hours=4), after_noon(hours=6), "dee"),
            (after_noon(hours=7), after_noon(hours=7), "cy"),
            (after_noon(hours=8), None, None),
        ]
    )


def test_change_joins_to_outages_overlapping_its_interval(spark):
    first_run = datetime(2024, 3, 8, 2)
    second_run = first_run + timedelta(days=7)
    outages = [
        (1, first_run - ONE_MICROSECOND, first_run, "ended in time"),
        (1, first_run, first_run + ONE_MICROSECOND, "at the start"),
        (1, second_run - ONE_MICROSECOND, None, "at the end"),
        (1, second_run, None, "began too late"),
    ]
    schema = "instance_id bigint, off_at timestamp_ntz, on_at timestamp_ntz, switched_off_by string"
    joined_df = join_overlapping_changes(
        make_df(spark, schema, outages),
        database_changes(spark),
        database_changes(spark, {}),
    )
    assert rows(joined_df, "switched_off_by", "run_id") == to_multiset(
        zip([outage[3] for outage in outages], [None, 2, 2, None])
    )


def test_log_and_catalog_are_reconciled_as_of_latest_capture(spark, tmp_path):
    script = "GRANT SELECT ON s.agreed TO ann; GRANT SELECT ON s.lost TO ann; REVOKE SELECT ON s.left FROM ann"
    audit_events = [
        {"statement": script},
        {
            "statement": "GRANT SELECT ON s.switched TO ann WITH GRANT OPTION",
            "session_id": 52,
        },
        {
            "statement": "GRANT SELECT ON s.later TO ann",
            "event_time": after_noon(days=30),
        },
        {"statement": "GRANT SELECT ON dropped.s.t TO ann", "session_id": 53},
    ]
    states = [
        make_permission_state(1, "GRANT", "s", name, capture=2)
        for name in ("Agreed", "left", "switched", "old", "slipped")
    ]
    users = [make_principal(1, "Ann"), make_principal(1, "renamed since", capture=2)]
    tables = {
        "audit_events": audit_events,
        "database_permission_states": [
            *states,
            make_permission_state(1, "GRANT", "s", "old"),
        ],
    }
    findings_df = object_permission_reconciliation(
        spark, write_exports(tmp_path, database_principals=users, **tables)
    )
    assert rows(
        findings_df, "object_name", "finding", "logged_state", "in_first_capture"
    ) == to_multiset(
        [
            ("lost", "missing", "GRANT", False),
            ("left", "other_state", "REVOKE", False),
            ("switched", "other_state", "GRANT_WITH_GRANT_OPTION", False),
            ("old", "unexplained", None, True),
            ("slipped", "unexplained", None, False),
        ]
    )
