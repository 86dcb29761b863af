"""Test administrator, segregation-of-duties, ownership and password checks. Events name logins but contain no passwords."""

from datetime import timedelta

from grantwatch.analytics.ownership import get_latest_owners
from grantwatch.analytics.passwords import (
    compute_password_ages,
    detect_password_takeovers,
)
from grantwatch.analytics.privileges import (
    find_administrator_logins,
    find_duty_conflicts,
)
from grantwatch.analytics.reach import resolve_effective_server_permissions
from grantwatch.operators import graph
from tests.support import (
    NOON,
    ONE_MICROSECOND,
    to_multiset,
    make_catalog,
    make_export_df,
    history,
    after_noon,
    make_membership,
    make_permission,
    make_principal,
    rows,
)


def make_role(principal_id, name):
    return make_principal(principal_id, name, type_desc="SERVER_ROLE")


def make_principal_event(login, time, **columns):
    return {"session_server_principal_name": login, "event_time": time} | columns


def reset(login, time, by="helpdesk", **columns):
    action = {
        "action_name": "RESET PASSWORD",
        "class_type_desc": "LOGIN",
        "target_server_principal_name": login,
    }
    return make_principal_event(by, time) | action | columns


def test_finds_administrators_through_nested_and_cyclic_roles(spark):
    logins = [
        make_principal(principal_id, name)
        for principal_id, name in enumerate(
            ["direct", "nested", "granted", "heir", "plain"]
        )
    ]
    catalog = make_catalog(
        spark,
        "server",
        [
            *logins,
            make_principal(5, "sysadmin"),
            make_role(10, "SysAdmin "),
            make_role(11, "ops"),
            make_role(12, "oncall"),
            make_role(13, "x"),
        ],
        [
            make_membership(0, 10),
            make_membership(0, 13),
            make_membership(1, 12),
            make_membership(12, 11),
            make_membership(11, 12),
            make_membership(11, 10),
            make_membership(3, 13),
        ],
        [
            make_permission(2, "CONTROL SERVER"),
            make_permission(13, "control server"),
            make_permission(4),
        ],
    )
    assert rows(
        find_administrator_logins(catalog), "name", "powers", "only_inherited"
    ) == to_multiset(
        [
            ("direct", "control server,sysadmin", False),
            ("nested", "sysadmin", True),
            ("granted", "control server", False),
            ("heir", "control server", True),
        ]
    )


def test_direct_server_permission_also_inherited_from_role_is_reported_as_redundant(
    spark,
):
    grants = [
        make_permission(1, class_desc="SERVER"),
        make_permission(2, class_desc="server"),
        make_permission(2, class_desc="PORT"),
    ]
    catalog = make_catalog(
        spark,
        "server",
        [make_principal(1, "ann"), make_role(2, "ops")],
        [make_membership(1, 2)],
        grants * 2,
    )
    permissions_df = resolve_effective_server_permissions(catalog).filter(
        "principal_id = 1"
    )
    assert rows(permissions_df, "permission_type", "depth", "via_roles") == to_multiset(
        [("server", 0, 1), ("port", 1, 1)]
    )


def test_duty_conflict_requires_both_roles_in_same_database(spark):
    principals = [
        make_principal(1, "ann"),
        make_principal(2, "bob"),
        make_role(3, "Pay"),
        make_role(4, "approve "),
        make_role(5, "leads"),
    ]
    catalog = make_catalog(
        spark,
        "database",
        [
            *principals,
            *(principal | {"database_name": "other"} for principal in principals),
        ],
        [
            make_membership(1, 3),
            make_membership(1, 5),
            make_membership(5, 4),
            make_membership(2, 3),
            make_membership(2, 4, database_name="other"),
        ],
    )
    assert rows(find_duty_conflicts(catalog, [("pay", "approve")])) == to_multiset(
        [(1, "sales", 1, "ann", "pay", 1, "approve", 2)]
    )


def test_long_chain_of_unprivileged_roles_is_not_traversed(spark, monkeypatch):
    row_counts = []
    original_materialize = graph.materialize_measured

    def materialize_and_count(df, **metric_exprs):
        materialized_df, metrics = original_materialize(df, **metric_exprs)
        row_counts.append(materialized_df.count())
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_measured", materialize_and_count)
    role_names = [
        "sysadmin",
        "db_securityadmin",
        "db_ddladmin",
        *(f"link {i}" for i in range(200)),
    ]
    principals = [
        make_principal(-1, "ann"),
        *(make_role(role_id, name) for role_id, name in enumerate(role_names)),
    ]
    memberships = [
        *(make_membership(-1, role_id) for role_id in range(4)),
        *(make_membership(role_id, role_id + 1) for role_id in range(3, 202)),
    ]
    assert (
        find_administrator_logins(
            make_catalog(spark, "server", principals, memberships)
        ).count()
        == 1
    )
    assert (
        find_duty_conflicts(
            make_catalog(spark, "database", principals, memberships)
        ).count()
        == 1
    )
    assert row_counts == [1, 0, 2, 0]


def test_latest_successful_transfer_determines_owner(spark):
    def make_transfer(object_name, owner, minutes, **columns):
        action = {
            "action_name": "TAKE OWNERSHIP",
            "object_name": object_name,
            "target_server_principal_name": owner,
        }
        return make_principal_event(
            "cy", after_noon(minutes=minutes), **action, **columns
        )

    history_df = history(
        spark,
        *(
            make_transfer("orders", "bob", 0),
            make_transfer("ORDERS", "Ann", 1),
            make_transfer("orders", "bob", 2, succeeded=False),
        ),
        *(
            make_transfer("stock", "bob", 0),
            make_transfer("notes", "leaver", 0),
            make_transfer("memos", "ann", 0),
        ),
        make_transfer("memos", None, 1),
        make_transfer("stage", "ann", 0, class_type_desc="SCHEMA", schema_name="stage"),
        make_transfer(
            None,
            None,
            1,
            statement="/* to [ann] */ ALTER AUTHORIZATION ON SCHEMA::[Stage] TO [old user]",
        ),
        make_transfer("lines", "bob", 0, class_type_desc="TABLE", schema_name="s"),
        make_transfer(
            "lines",
            "ann",
            1,
            schema_name="s",
            statement="ALTER AUTHORIZATION ON s.lines TO ann",
        ),
    )
    logins_df = make_export_df(
        spark,
        "server_principals",
        [make_principal(1, "ann"), make_principal(2, "Bob", is_disabled=True)],
    )
    assert rows(
        get_latest_owners(history_df, logins_df), "object_name", "owner", "owner_status"
    ) == to_multiset(
        [
            ("orders", "ann", "enabled"),
            ("stock", "bob", "disabled"),
            ("notes", "leaver", "missing"),
            ("memos", None, "unknown"),
            ("stage", "old user", "missing"),
            ("lines", "ann", "enabled"),
        ]
    )


def test_password_age_is_measured_from_last_change_or_login_creation(spark):
    logins = [
        make_principal(1, "Changed"),
        make_principal(2, "untouched", create_date=after_noon(days=-90)),
        make_principal(3, "recreated", create_date=after_noon(days=4)),
        make_principal(4, "disabled", is_disabled=True),
        make_principal(5, "domain", type_desc="WINDOWS_LOGIN"),
        make_principal(6, "unlocked"),
        make_principal(7, "unclassed"),
    ]
    history_df = history(
        spark,
        *(reset("changed", after_noon(days=days)) for days in (0, 1, 10)),
        reset("untouched", NOON, succeeded=False),
        reset("untouched", NOON, class_type_desc="USER"),
        reset("recreated", NOON),
        reset(
            "untouched",
            NOON,
            action_name="ALTER",
            statement="-- ALTER LOGIN untouched WITH PASSWORD = ''",
        ),
        reset(
            "unlocked",
            after_noon(days=2),
            action_name="UNLOCK",
            statement="ALTER LOGIN [x] WITH PASSWORD = '' UNLOCK",
        ),
        reset(
            None,
            after_noon(days=3),
            class_type_desc=None,
            statement="ALTER LOGIN [Unclassed] WITH PASSWORD = ''",
        ),
    )
    ages_df = compute_password_ages(
        make_export_df(spark, "server_principals", logins),
        history_df,
        as_of=after_noon(days=10),
    )
    assert rows(ages_df, "name", "change_logged", "age_days") == to_multiset(
        [
            ("Changed", True, 9),
            ("untouched", False, 100),
            ("recreated", False, 6),
            ("unlocked", True, 8),
            ("unclassed", True, 7),
        ]
    )


def test_detects_takeover_when_login_is_used_within_an_hour_of_reset_by_another_login(
    any_spark,
):
    reset_time = after_noon(minutes=59)
    one_hour = timedelta(hours=1)
    history_df = history(
        any_spark,
        *(
            reset(login, reset_time)
            for login in ("Prompt", "prompt", "on the hour", "too late")
        ),
        *(
            make_principal_event("PROMPT", reset_time + timedelta(seconds=seconds))
            for seconds in (-1, 0, 90, 95)
        ),
        make_principal_event("on the hour", reset_time + one_hour),
        make_principal_event("too late", reset_time + one_hour + ONE_MICROSECOND),
        make_principal_event("too late", reset_time + ONE_MICROSECOND, instance_id=2),
        *(
            reset("own", reset_time, by="Own"),
            make_principal_event("own", reset_time + ONE_MICROSECOND),
        ),
    )
    assert rows(
        detect_password_takeovers(history_df), "login", "changed_by", "delay_seconds"
    ) == to_multiset([("prompt", "helpdesk", 90), ("on the hour", "helpdesk", 3600)])
