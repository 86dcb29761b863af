"""Test the replay of permission statements. All statements here are synthetic."""

import random

from grantwatch.analytics.object_permissions import reconstruct_object_permissions
from tests.support import to_multiset, events, after_noon, lookups, rows

RESULT_COLUMNS = (
    "schema_name",
    "object_name",
    "column_name",
    "grantee",
    "permission_name",
    "state",
)


def expected_grant(permission="select", on=("s", "t", None), to="u", state="GRANT"):
    return (*on, to, permission, state)


# Each case pairs a script (one statement string per event, in order) with the expected final permissions.
SCRIPT_CASES = [
    (["GRANT SELECT ON [s].[t] TO [U]"], [expected_grant()]),
    (["grant\nselect on object :: S . t to u;"], [expected_grant()]),
    (["GRANT SELECT ON t TO u"], [expected_grant(on=("home", "t", None))]),
    (
        ["GRANT SELECT ON s.t TO u", "DENY SELECT ON s.t TO u CASCADE"],
        [expected_grant(state="DENY")],
    ),
    (["DENY SELECT ON s.t TO u", "REVOKE SELECT ON s.t FROM u"], []),
    (["REVOKE SELECT ON s.t FROM u; GRANT SELECT ON s.t TO u"], [expected_grant()]),
    (["GRANT SELECT ON s.t TO u\nREVOKE SELECT ON s.t TO u"], []),
    (
        ["GRANT VIEW  DEFINITION ON SCHEMA::[s] TO u"],
        [expected_grant("view definition", ("s", None, None))],
    ),
    (
        ["GRANT SELECT, ALTER ON s.t TO u, [a,b]"],
        [expected_grant(p, to=to) for p in ("select", "alter") for to in ("u", "a,b")],
    ),
    (
        ["GRANT SELECT ON s.t (a, [b c]) TO u", "REVOKE SELECT ON s.t (a) FROM u"],
        [expected_grant(on=("s", "t", "b c"))],
    ),
    (
        ["GRANT UPDATE (a), SELECT ON s.t TO u"],
        [expected_grant("update", ("s", "t", "a")), expected_grant()],
    ),
    (["GRANT SELECT ON s.t (a) TO u", "REVOKE SELECT ON s.t FROM u"], []),
    (
        ["DENY SELECT ON s.t TO u", "GRANT SELECT ON s.t (a) TO u"],
        [expected_grant(state="DENY"), expected_grant(on=("s", "t", "a"))],
    ),
    (
        ["GRANT SELECT ON [s].[a]]b--'] TO [hq\\łu]"],
        [expected_grant(on=("s", "a]b--'", None), to="hq\\łu")],
    ),
    (
        [
            '-- it\'s urgent\r\nGRANT/* "x" */SELECT ON s.t TO u /* DENY SELECT ON s.t TO u */'
        ],
        [expected_grant()],
    ),
    (
        [
            "EXEC note 'GRANT SELECT ON s.t TO u'",
            "CREATE USER [grant select on s.t to u]",
        ],
        [],
    ),
    (["GRANT CONNECT TO u GRANT IMPERSONATE ON LOGIN::[x] TO u", "", None], []),
    (
        [
            "GRANT CONNECT TO u WITH GRANT OPTION",
            "REVOKE GRANT OPTION FOR CONNECT FROM u CASCADE",
        ],
        [],
    ),
    (
        [
            "GRANT SELECT ON s.t TO u, v",
            "DROP USER IF EXISTS [V]",
            "ALTER ROLE r DROP MEMBER u",
        ],
        [expected_grant()],
    ),
    (
        ["DENY ALTER ON s.t TO u; DROP USER u; GRANT SELECT ON s.t TO u"],
        [expected_grant()],
    ),
    (
        ["GRANT SELECT, CONTROL ON s.t TO u", "REVOKE ALL PRIVILEGES ON s.t FROM u"],
        [expected_grant("control")],
    ),
    (
        ["GRANT ALL ON s.t TO u"],
        [
            expected_grant(name)
            for name in ("delete", "insert", "references", "select", "update")
        ],
    ),
    (
        ["GRANT SELECT ON s.t TO u", "REVOKE SELECT ON s.t (a) FROM u"],
        [expected_grant(), expected_grant(on=("s", "t", "a"), state="REVOKE")],
    ),
    (
        [
            "GRANT SELECT ON s.t TO a WITH GRANT OPTION; GRANT SELECT ON s.t TO u; DENY SELECT ON s.t TO c",
            "GRANT SELECT ON s.t TO b WITH GRANT OPTION AS a",
            "GRANT SELECT ON s.t TO c, u AS b",
            "REVOKE SELECT ON s.t FROM a CASCADE",
            "GRANT SELECT ON s.t TO later AS a",
        ],
        [expected_grant(), expected_grant(to="later")],
    ),
]


def replay_permission_events(spark, *records):
    return reconstruct_object_permissions(events(spark, *records), lookups(spark))


def make_script_events(statements, **columns):
    return [
        {
            "statement": statement,
            "event_time": after_noon(seconds=n),
            "schema_name": "home",
        }
        | columns
        for n, statement in enumerate(statements)
    ]


def test_scripts_produce_expected_permissions(spark):
    audit_events = [
        record
        for case_id, (statements, _) in enumerate(SCRIPT_CASES)
        for record in make_script_events(statements, instance_id=case_id)
    ]
    result = (
        replay_permission_events(spark, *audit_events)
        .select("instance_id", *RESULT_COLUMNS)
        .collect()
    )
    for case_id, (statements, expected) in enumerate(SCRIPT_CASES):
        assert to_multiset(
            row[1:] for row in result if row.instance_id == case_id
        ) == to_multiset(expected), statements


def test_grant_option_can_be_revoked_independently(spark):
    statements = [
        "GRANT SELECT ON s.t TO a, b, c WITH GRANT OPTION",
        "GRANT SELECT ON s.t TO a",
        "REVOKE GRANT OPTION FOR SELECT ON s.t FROM b CASCADE",
        "REVOKE SELECT ON s.t FROM c; GRANT SELECT ON s.t TO c",
    ]
    assert rows(
        replay_permission_events(spark, *make_script_events(statements)),
        "grantee",
        "grantable",
    ) == to_multiset([("a", True), ("b", False), ("c", False)])


def test_replay_reassembles_statements_without_false_grants_from_missing_fragments(
    spark,
):
    fragments = {
        1: "GRANT SELECT ON s.t TO a; GRANT SEL",
        2: "ECT ON s.t TO b; GRANT SELECT ON s.t TO pub",
        4: "lic; GRANT SELECT ON s.t TO d",
    }
    audit_events = [
        {"sequence_number": number, "statement": text}
        for number, text in fragments.items()
    ]
    failed_event = {
        "statement": "GRANT SELECT ON s.t TO e",
        "succeeded": False,
        "session_id": 99,
    }
    assert rows(
        replay_permission_events(spark, *audit_events, *audit_events, failed_event),
        "grantee",
        "unparsed_command",
    ) == to_multiset(
        [("a", None), ("b", None), ("d", None), (None, "grant select on s.t to pub?\n")]
    )


def test_replay_resolves_cross_database_names_and_reports_unparsed_commands(spark):
    statements = [
        "GRANT SELECT ON [HR].dbo.t TO u",
        "GRANT SELECT ON hr..v TO u",
        "GRANT SELECT ON TO u",
    ]
    assert rows(
        replay_permission_events(spark, *make_script_events(statements)),
        "level",
        "database_name",
        "schema_name",
        "object_name",
    ) == to_multiset(
        [
            ("OBJECT", "hr", "dbo", "t"),
            ("OBJECT", "hr", "home", "v"),
            ("UNPARSED", "sales", None, None),
        ]
    )


def test_random_log_matches_sequential_replay(any_spark):
    rng, state, statements = random.Random(6), {}, []
    for _ in range(300):
        verb, table, user = (
            rng.choice(["GRANT", "DENY", "REVOKE"]),
            rng.choice("tuv"),
            rng.choice("abcdef"),
        )
        column = rng.choice([None, "x", "y", "z"])
        statements.append(
            f"{verb} SELECT ON s.{table} {f'({column})' if column else ''} TO {user}"
        )
        if column is None:
            state = {
                key: value
                for key, value in state.items()
                if (key[0], key[2]) != (table, user)
            }
        state[table, column, user] = verb
    audit_events = make_script_events(statements)
    rng.shuffle(audit_events)
    expected = [
        ("s", table, column, user, "select", verb)
        for (table, column, user), verb in state.items()
        if {verb, state.get((table, None, user), "REVOKE")} != {"REVOKE"}
    ]
    assert rows(
        replay_permission_events(any_spark, *audit_events), *RESULT_COLUMNS
    ) == to_multiset(expected)
