from grantwatch.jobs.policy import (
    activate_specification,
    install_policy,
    upgrade_specification,
)
from grantwatch.plans.policy import (
    expand_policy,
    filter_by_policy,
    count_unwatched_activity,
)
from grantwatch.tables import (
    ACTIVE_SPECIFICATION,
    AUDIT_SPECIFICATION,
    UNREADABLE_TARGETS,
)
from tests.support import to_multiset, events, make_export_df, rows, values

UNPARSEABLE_VERSIONS = [
    None,
    "",
    "2019",
    "v15.0",
    "9.0.1",
    "15.",
    "12\n",
    " 15",
    "١٥.0",
]


def target(instance_id, version, database=None, **columns):
    scope = "DATABASE" if database else "SERVER"
    return {
        "instance_id": instance_id,
        "product_version": version,
        "scope": scope,
        "database_name": database,
    } | columns


def targets(spark, *records):
    return make_export_df(spark, "audit_targets", records)


def test_action_group_count_depends_on_scope_and_version(spark):
    targets_df = targets(
        spark,
        target(1, "10.50.1600"),
        target(2, "11.0.2100"),
        target(3, "9.00.5000", "sales"),
        target(4, "15", "sales"),
        target(5, "15.0", scope="server"),
    )
    assert rows(
        expand_policy(targets_df).groupBy("instance_id").count()
    ) == to_multiset([(1, 18), (2, 20), (3, 11), (4, 13)])


def test_install_overwrites_specification_and_quarantines_unparseable_targets(
    spark, store
):
    install_policy(store, targets(spark, target(1, "15.0")))
    install_policy(
        store,
        targets(
            spark,
            target(2, "15.0"),
            *(target(3, version) for version in UNPARSEABLE_VERSIONS)
        ),
    )
    assert values(store.read(AUDIT_SPECIFICATION), "instance_id") == [2] * 20
    assert set(values(store.read(UNREADABLE_TARGETS), "product_version")) == set(
        UNPARSEABLE_VERSIONS
    )


def test_event_is_kept_once_if_covered_by_server_or_database_policy(spark):
    targets_df = targets(
        spark,
        target(1, "10.5"),
        target(1, "10.5", "sales"),
        target(2, "15.0", "SALES "),
        target(3, "?"),
    )
    common_group = "AUDIT_CHANGE_GROUP"
    newer_group = "USER_DEFINED_AUDIT_GROUP"
    server_group = "SERVER_PERMISSION_CHANGE_GROUP"
    included = [
        (1, "sales", common_group),
        (1, "sales", common_group),
        (1, None, server_group),
        (2, "Sales", newer_group),
    ]
    excluded = [
        (1, "sales", newer_group),
        (1, "sales", None),
        (2, "sales", server_group),
        (2, None, common_group),
        (3, "sales", common_group),
    ]
    columns = ("instance_id", "database_name", "action_group")
    events_df = events(
        spark,
        *(dict(zip(columns, case)) for case in included + excluded),
        {"capture": 2, "action_group": common_group}
    )
    assert rows(filter_by_policy(events_df, targets_df), *columns) == to_multiset(
        included
    )
    unwatched_df = (
        count_unwatched_activity(events_df, targets_df).groupBy("reason").sum("events")
    )
    assert rows(unwatched_df) == to_multiset(
        [("version_too_old", 1), ("not_in_policy", 1), ("no_readable_target", 4)]
    )


def test_upgrade_skips_instances_with_unparseable_version(spark, store):
    first_capture = [target(1, "10.5"), target(2, "15.0"), target(3, "10.5")]
    second_capture = [
        target(1, "11.0"),
        target(3, "15.0"),
        target(3, None, "sales"),
        target(4, "10.5", "New"),
    ]
    targets_df = targets(
        spark, *first_capture, *(record | {"capture": 2} for record in second_capture)
    )
    activate_specification(store, targets_df, 1)
    changes_df = upgrade_specification(store, targets_df, 2)
    assert rows(changes_df.groupBy("instance_id", "change").count()) == to_multiset(
        [(1, "ADD", 2), (2, "DROP", 20), (4, "ADD", 11)]
    )
    assert upgrade_specification(store, targets_df, 2).isEmpty()
    assert rows(
        store.read(ACTIVE_SPECIFICATION).groupBy("instance_id").count()
    ) == to_multiset([(1, 20), (3, 18), (4, 11)])
