"""Tests for predicate pushdown, column pruning and partition pruning in file scans."""

import re

import pyarrow.parquet as pq
import pytest

from grantwatch.analytics.queries import failure_bursts
from grantwatch.plans.fleet import Fleet
from grantwatch.schemas import EXPORT_SCHEMAS
from tests.support import rows


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that prints query plans without truncating scan metadata."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return verbose_session


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def get_explain_output(df):
        df.explain()
        return capsys.readouterr().out

    return get_explain_output


def find_table_scans(plan, table):
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


def test_event_load_pushes_down_filters_and_shuffles_only_lookups(
    session, sample, plan_of
):
    plan = plan_of(Fleet(session, sample).history())
    (scan,) = find_table_scans(plan, "audit_events")
    for pushed_filter in (
        "GreaterThan(session_id,50)",
        "EqualTo(sequence_number,1)",
        "GreaterThan(event_time,1990",
    ):
        assert pushed_filter in scan
    assert re.findall(r"Exchange \w+partitioning\((\w+)#", plan) == [
        "action_id",
        "excepted_login",
    ]


def test_detection_query_prunes_unused_columns(session, sample, plan_of):
    (scan,) = find_table_scans(plan_of(failure_bursts(session, sample)), "audit_events")
    scanned_columns = set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1]))
    assert "succeeded" in scanned_columns and not scanned_columns & {
        "additional_information",
        "database_name",
        "object_name",
    }


def test_partitioning_by_capture_preserves_rows_and_enables_pruning(
    session, sample, tmp_path, plan_of
):
    for name, schema in EXPORT_SCHEMAS.items():
        partition_columns = [column for column in schema.names if column == "capture"]
        pq.write_to_dataset(
            pq.read_table(f"{sample}/{name}.parquet"),
            tmp_path / f"{name}.parquet",
            partition_columns,
        )
    unpartitioned = Fleet(session, sample)
    partitioned = Fleet(session, tmp_path)
    assert rows(partitioned.events()) == rows(unpartitioned.events())
    assert rows(partitioned.server_snapshots(2)) == rows(
        unpartitioned.server_snapshots(2)
    )

    plan = plan_of(partitioned.server_snapshots(2))
    for table in ("server_principals", "server_role_members", "server_permissions"):
        assert all(
            re.search(r"PartitionFilters: \[[^\]]*capture#\d+ = 2", scan)
            for scan in find_table_scans(plan, table)
        )
