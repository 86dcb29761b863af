"""Random synthetic test data for a small server fleet, weighted towards edge cases.

Values are drawn from small pools to produce names that differ only in case or padding, tied and boundary timestamps,
cyclic role memberships and dangling IDs. The data is skewed so that one instance has most of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    ACTIONS,
    CREATED,
    MODIFIED,
    ONE_MICROSECOND,
    make_permission,
    make_principal,
    write_exports,
)

CAPTURES = (1, 2, 3)
CAPTURES_BY_INSTANCE = {1: CAPTURES, 2: (1, 2), 2**40: (2, 3), 7: (1, 3)}

_NAMES = [
    "hq\\ann",
    "HQ\\Ann ",
    "lab\\bob",
    "app_x_ro",
    "ops\\svc_a",
    "éva",
    "ÉVA",
    "eva",
    " eva",
    "n/a",
    "<i>&",
    "",
]
_ROLES = [
    "admin",
    "Admin ",
    "hq\\ops",
    "a.*b",
    "securityadmin",
    "db_securityadmin",
    "DB_DDLadmin ",
    "db_datawriter",
]
_DATABASES = ["master", "billing", "Billing ", "007", "płace/=%"]
_PERMISSIONS = [
    "CONNECT",
    "connect ",
    "ALTER",
    "SELECT",
    "VIEW <ANY>",
    "Control Server",
]
_LOGIN_TYPES = ["SQL_LOGIN", "SQL_LOGIN", "sql_login ", "WINDOWS_LOGIN"]
_SIDS = [f"0x{i:02}" for i in range(9)]
_VERSIONS = [
    "15.0.1",
    "15.0.1",
    "11.0.2",
    "10.50.4",
    "9.00.1",
    "11",
    "9.0.1",
    "15.",
    "12\n",
    "",
    None,
]
_ACTION_GROUPS = [
    "AUDIT_CHANGE_GROUP",
    "SERVER_PERMISSION_CHANGE_GROUP",
    "USER_DEFINED_AUDIT_GROUP",
    "audit_change_group",
    None,
]
_ACTION_CODES = [
    "G",
    "G",
    "ADD",
    "ADD",
    "DROP",
    "NEW",
    "OWN",
    "PW",
    "IMP",
    "TWO",
    "MIX",
    "g",
    None,
]
_TIME_STEPS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 1, 2, 3, 5, 10, 30, 60, 24 * 60)
]
_OUTLIER_TIMES = [datetime(1980, 1, 1), datetime(1990, 1, 1, 23, 59, 59)]
_DST_GAP_TIMES = [datetime(2024, 3, 31, 0, 30), datetime(2024, 3, 31, 2, 30)]
_STATEMENTS = [
    None,
    "",
    "rotate key",
    "ROTATE \r\nKEY  ",
    " rotate key",
    "x 'a\n1' [b 22",
    "🔑" * 90,
    "y" * 4001,
]
_EXCEPTIONS = [
    ("EVA ", " Rotate key "),
    ("eva", "rotate key"),
    ("lab\\bob", None),
    (None, ""),
    ("éva", "rotate \nkey"),
]


def _generate_catalog(
    rng: random.Random, scope: dict, captures: tuple, level: str
) -> tuple[list, list, list]:
    """Generate principals, memberships and permissions for one server or database, with changes between captures."""
    role_type = f"{level}_ROLE"
    classes = [level, level, level.lower() + " ", "SCHEMA"]

    def generate_principal(principal_id: int) -> dict:
        is_role = principal_id < 5
        return {
            "principal_id": principal_id,
            "sid": rng.choice([*_SIDS, None]),
            "name": rng.choice(_ROLES if is_role else _NAMES),
            "type_desc": role_type if is_role else rng.choice(_LOGIN_TYPES),
            "is_disabled": rng.choice([False, False, False, True, None]),
            "create_date": CREATED,
        }

    principal_pool = [generate_principal(principal_id) for principal_id in range(12)]
    membership_pairs = sorted(
        {(rng.randrange(13), rng.choice([0, 1, 2, 3, 4, 99])) for _ in range(18)}
    )
    grants = [
        (
            rng.randrange(13),
            rng.randrange(13),
            rng.choice(_PERMISSIONS),
            rng.choice(classes),
        )
        for _ in range(30)
    ]
    principals, members, permissions = [], [], []
    for capture in captures:
        common_fields = scope | {"capture": capture}
        for principal in principal_pool:
            updates = [
                {"is_disabled": True},
                {"create_date": CREATED + ONE_MICROSECOND * capture},
                {"modify_date": MODIFIED + ONE_MICROSECOND},
            ]
            principal |= rng.choice(
                [*updates, {"name": principal["name"].upper()}, *[{}] * 12]
            )
        principals += [
            common_fields | principal
            for principal in principal_pool
            if rng.random() < 0.93
        ]
        members += [
            common_fields
            | {"member_principal_id": member_id, "role_principal_id": role_id}
            for member_id, role_id in membership_pairs
            if rng.random() < 0.75
        ]
        grant_columns = (
            "grantee_principal_id",
            "grantor_principal_id",
            "permission_name",
            "class_desc",
        )
        permissions += [
            common_fields | dict(zip(grant_columns, grant))
            for grant in grants * 2
            if rng.random() < 0.55
        ]
    return principals, members, permissions


def _generate_event_sequence(
    rng: random.Random, instance_id: int, capture: int
) -> list[dict]:
    """Generate related audit events for one login, with a start time that other sequences are likely to share."""
    start = datetime(2024, 3, 1) + timedelta(
        days=7 * capture - rng.choice([0, 1, 1, 4, 7, 7, 9])
    )
    if rng.random() < 0.08:
        start = rng.choice(
            _OUTLIER_TIMES + (_DST_GAP_TIMES if capture == CAPTURES[-1] else [])
        )
    login = rng.choice([*_NAMES, None])
    target = rng.choice([*_NAMES, None])
    failure_rate = rng.choice([0.1, 0.1, 0.9])
    role = rng.choice([*_ROLES, None])
    database = rng.choice([*_DATABASES, None])
    records = []
    for _ in range(rng.choice([1, 6, 25])):
        securable = rng.choice(["", "", " ON [dbo].[orders]", " ON SCHEMA::[a]]b]"])
        command = f"GRANT {rng.choice(_PERMISSIONS + _ROLES)}{securable} TO [{target}]"
        record = {
            "instance_id": instance_id,
            "capture": capture,
            "event_time": start
            + rng.choice(_TIME_STEPS)
            + ONE_MICROSECOND * rng.choice([0, 0, 0, 1, -1]),
            "sequence_number": rng.choice([*[1] * 12, 0, 2, 3]),
            "action_id": rng.choice(_ACTION_CODES),
            "succeeded": rng.random() > failure_rate,
            "is_column_permission": rng.random() < 0.2,
            "session_id": rng.choice([*[51] * 6, 50, 32768]),
            "class_type": rng.choice(["LG", "LG", "RS", "RS", "??", None]),
            "session_server_principal_name": login,
            "server_principal_name": rng.choice([login, target]),
            "target_server_principal_name": target,
            "database_name": database,
            "schema_name": rng.choice([None, "dbo", "s" * 128, "s" * 128 + " "]),
            "object_name": role,
            "statement": rng.choice([command, command, rng.choice(_STATEMENTS)]),
            "action_group": rng.choice(_ACTION_GROUPS),
        }
        duplicate = record | {"capture": min(capture + rng.randrange(2), CAPTURES[-1])}
        records += [record, duplicate] if rng.random() < 0.15 else [record]
    return records


def _add_similar_logins(tables: dict[str, list[dict]]) -> None:
    """Add three logins with identical or near-identical permissions, which random data is unlikely to contain."""
    common_fields = {"capture": CAPTURES[-1], "database_name": "clones"}
    for principal_id, grants in enumerate(("abcd", "abcd", "abcde")):
        tables["login_directory"].append(
            {"sid": f"sid-clone{principal_id}", "login_name": f"clone{principal_id}"}
        )
        tables["database_principals"].append(
            make_principal(principal_id, f"clone{principal_id}", **common_fields)
        )
        tables["database_permissions"] += [
            make_permission(principal_id, name, **common_fields) for name in grants
        ]


def _add_permission_and_audit_states(
    rng: random.Random, tables: dict[str, list[dict]]
) -> None:
    """Add the detailed permission state exports, and audit on/off changes at the timestamps of sampled events."""
    for level, permission_names in (
        ("server", ["IMPERSONATE", "impersonate "] * 8),
        ("database", ["SELECT", "select "]),
    ):
        tables[f"{level}_permission_states"] = []
        for grant in tables[f"{level}_permissions"]:
            stable_rng = random.Random(str(grant | {"capture": None}))
            securable = [
                stable_rng.choice(pool)
                for pool in (["dbo", "DBO "], _NAMES[:8], ["id"])
            ]
            securable = (
                securable if level == "server" else securable[: stable_rng.randrange(4)]
            )
            tables[f"{level}_permission_states"].append(
                grant
                | dict(zip(("schema_name", "object_name", "column_name"), securable))
                | {
                    "permission_name": stable_rng.choice(
                        [*permission_names, "Control Server"]
                    ),
                    "class_desc": stable_rng.choice(
                        ["SERVER_PRINCIPAL", "object_or_column"]
                    ),
                    "state_desc": rng.choice(
                        ["GRANT", "GRANT", "GRANT_WITH_GRANT_OPTION", "DENY", "deny"]
                    ),
                }
            )
    sampled_events = rng.sample(tables["audit_events"], 120)
    tables["audit_switches"] = [
        event | {"new_state": rng.choice(["ON", "OFF", "on", None])}
        for event in sampled_events * 2
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "login_directory": [
            {"sid": sid, "login_name": rng.choice(_NAMES)} for sid in _SIDS[:-2]
        ],
        "audit_actions": [
            *ACTIONS,
            {"action_id": "MIX", "name": "impersonate"},
            {"action_id": "MIX", "name": "SWITCH"},
        ],
        "audit_exceptions": [
            {
                "id": 3 * i,
                "session_server_principal_name": login,
                "statement": statement,
            }
            for i, (login, statement) in enumerate(_EXCEPTIONS)
        ],
        "audit_events": [
            record
            for instance_id in rng.choices([1, 1, 1, 2, 7, 404], k=200)
            for record in _generate_event_sequence(
                rng, instance_id, rng.choice(CAPTURES)
            )
        ],
    }
    for instance_id, captures in CAPTURES_BY_INSTANCE.items():
        for database in (
            None,
            *(_DATABASES if instance_id == 1 else rng.sample(_DATABASES, 2)),
        ):
            level, scope = "DATABASE" if database else "SERVER", {
                "instance_id": instance_id,
                "database_name": database,
            }
            for table_suffix, records in zip(
                ("principals", "role_members", "permissions"),
                _generate_catalog(rng, scope, captures, level),
            ):
                tables.setdefault(f"{level.lower()}_{table_suffix}", []).extend(records)
            tables.setdefault("audit_targets", []).extend(
                scope
                | {
                    "capture": capture,
                    "server_instance_name": rng.choice(["host", "Host"]),
                    "product_version": rng.choice(
                        _VERSIONS[:6] if instance_id in (1, 2) else _VERSIONS
                    ),
                    "scope": rng.choice([*[level] * 9, level.lower()]),
                }
                for capture in captures
            )
    _add_similar_logins(tables)
    _add_permission_and_audit_states(rng, tables)
    return tables


def write_edge_case_exports(output_dir: Path, seed: int = 0) -> str:
    return write_exports(output_dir, **generate_edge_case_tables(seed))
