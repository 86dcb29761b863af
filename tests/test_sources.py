"""Tests for lossless export round trips. The edge-case strings and malformed lines are synthetic test data."""

import gzip
import json
import random
from datetime import datetime
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr
from grantwatch.plans.snapshots import filter_database
from grantwatch.schemas import AUDIT_EVENTS_SCHEMA
from grantwatch.sources.csv_records import (
    read_csv_blocks,
    parse_csv_blocks,
    whole_files_to_blocks,
)
from grantwatch.sources.database_folders import write_database_folders
from grantwatch.sources.exports import Exports
from grantwatch.sources.formats import FORMATS, create_export_writer
from grantwatch.tables import (
    CLEAN_EVENTS,
    IMPORTED_EVENTS,
    OVERSIZED_EVENTS,
    TORN_RECORDS,
)
from tests.support import (
    to_multiset,
    events,
    make_export_df,
    make_membership,
    make_principal,
    rows,
    values,
    write_table,
)

EDGE_CASE_STRINGS = [
    "",
    " a ",
    "a\r\nb",
    "\r",
    "\n",
    '"',
    'a"\n"b',
    "x\\",
    '\\"',
    "a,b",
    "\\N",
    "null",
    "#",
    "007",
    "1e3",
    "倉🔑",
]
EDGE_CASE_TIMES = [
    datetime(2024, 3, 31, 2, 30, 0, 999999),
    datetime(1980, 1, 1, 0, 0, 0, 1),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_catalog_export_round_trip_is_lossless(spark, tmp_path, file_format):
    principals = [
        make_principal(2**63 - 1, text, sid=text, create_date=time)
        for text in EDGE_CASE_STRINGS
        for time in EDGE_CASE_TIMES
    ]
    original_df = make_export_df(
        spark,
        "server_principals",
        [*principals, *[make_principal(1, "twin", sid=None, is_disabled=None)] * 2],
    )
    create_export_writer(original_df, file_format).save(
        str(tmp_path / f"server_principals.{file_format}")
    )
    assert rows(Exports(spark, tmp_path).checked("server_principals")) == rows(
        original_df
    )


def test_rejects_export_with_null_in_required_column(spark, tmp_path):
    (tmp_path / "login_directory.csv").write_text("sid,login_name\n0x01,\n")
    with pytest.raises(
        SparkRuntimeException, match="login_directory.login_name must not be null"
    ):
        Exports(spark, tmp_path).stacked("login_directory").collect()


def test_rejects_export_with_swapped_columns(spark, tmp_path):
    (tmp_path / "login_directory.csv").write_text("login_name,sid\nann,0x01\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        Exports(spark, tmp_path).directory().collect()


def test_missing_export_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="audit_events"):
        Exports(spark, tmp_path).events()


@pytest.mark.parametrize("file_format", FORMATS)
def test_database_names_round_trip_through_partition_directories(
    spark, tmp_path, file_format
):
    names = [
        *EDGE_CASE_STRINGS,
        "Sales",
        "sales",
        "in/out",
        "a=b",
        "19%20+",
        "..",
        "_x",
        "a*",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    original_df = make_export_df(
        spark,
        "database_role_members",
        [make_membership(1, 2, database_name=name) for name in names] * 2,
    )
    root = tmp_path / "databases" / f"database_role_members.{file_format}"
    write_database_folders(original_df, str(root), file_format)
    assert sum(path.is_dir() for path in root.iterdir()) == len(names)
    assert (
        "database_name"
        not in spark.read.load(str(root), file_format, header=True).columns
    )
    assert rows(Exports(spark, tmp_path).table("database_role_members")) == rows(
        original_df
    )


def test_database_name_can_exceed_directory_name_length_limit(spark, tmp_path):
    names = ["倉" * 128, "倉" * 127 + "~", "x" * 200, "x" * 201, "short"]
    original_df = make_export_df(
        spark,
        "database_role_members",
        [make_membership(1, 2, database_name=name) for name in names],
    )
    write_database_folders(
        original_df, str(tmp_path / "databases" / "database_role_members.parquet")
    )
    assert rows(Exports(spark, tmp_path).table("database_role_members")) == rows(
        original_df
    )


def test_database_filter_prunes_partitions(spark, tmp_path):
    root = tmp_path / "databases" / "database_role_members.parquet"
    write_database_folders(
        make_export_df(spark, "database_role_members", [make_membership(1, 2)]),
        str(root),
    )
    (root / "database=db-other").mkdir()
    (root / "database=db-other" / "broken.parquet").write_text(
        "made up, and not Parquet"
    )
    members_df = Exports(spark, tmp_path).table("database_role_members")
    assert values(filter_database(members_df, "s%"), "role_principal_id") == [2]


def csv_record(statement, group="A_GROUP"):
    return f"1,1,2024-03-04T12:00:00,1,G,true,false,51,{',' * 9}{statement},,{group}"


def make_csv_bytes(*lines, end="\r\n"):
    return end.join([",".join(AUDIT_EVENTS_SCHEMA.names), *lines]).encode()


@pytest.mark.parametrize(
    ("name", "end", "pack"),
    [("log.csv", "\r\n", bytes), ("log.csv.gz", "\n", gzip.compress)],
)
def test_large_csv_block_parsing_matches_whole_file_parsing(
    spark, tmp_path, name, end, pack
):
    # Synthetic test data: statements that resemble CSV records, and deliberately truncated records.
    statements = [
        "a",
        '"a,""b"""',
        f'"x\r\n{csv_record("forged")}\n{csv_record("forged")}\ny"',
        '"a\n"',
        '"\n\n1,"',
    ]
    record_variants = [
        *map(csv_record, statements),
        csv_record('"open\nquote')[:-10],
        "stray",
        "",
    ]
    content = make_csv_bytes(
        *random.Random(0).choices(record_variants, k=12_000),
        csv_record("last", "A_GRO"),
        end=end,
    )
    (tmp_path / name).write_bytes(pack(content))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    blocks_df = read_csv_blocks(partial(session.read.text, str(tmp_path / name)))
    block_texts = [
        block.value
        for block in sorted(blocks_df.collect(), key=lambda block: block.block)
    ]
    assert (
        "".join(block_texts).encode() == content
        and max(map(len, block_texts)) < len(content) / 2
    )
    whole_file_df = whole_files_to_blocks(
        session.read.text(str(tmp_path / name), wholetext=True)
    )
    expected_df = parse_csv_blocks(
        whole_file_df.withColumn("value", expr("left(value, length(value) - 1)")),
        AUDIT_EVENTS_SCHEMA,
    )
    assert rows(parse_csv_blocks(blocks_df, AUDIT_EVENTS_SCHEMA)) == rows(expected_df)


def test_event_export_preserves_line_endings_in_statements(spark, tmp_path):
    (tmp_path / "audit_events.csv").write_bytes(make_csv_bytes(csv_record('"x\r\ny"')))
    assert rows(
        Exports(spark, tmp_path).events(), "statement", "action_group"
    ) == to_multiset([("x\r\ny", "A_GROUP")])


def test_rejects_exception_list_without_statement_column(spark, tmp_path):
    (tmp_path / "audit_exceptions.csv").write_text(
        "id,session_server_principal_name,text\n1,cy,chore\n"
    )
    with pytest.raises(SparkRuntimeException, match="Malformed record"):
        Exports(spark, tmp_path).table("audit_exceptions").collect()
