from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from grantwatch.functions.html import render_cell, format_statement_preview
from grantwatch.functions.patterns import matches_pattern, like_pattern_to_regex
from grantwatch.functions.text import exception_key, fold, statement_key
from grantwatch.functions.times import (
    WEEKLY,
    Schedule,
    format_time,
    whole_seconds_between,
)
from tests.support import NOON, ONE_MICROSECOND, make_df

DST_GAP_TIME = datetime(2024, 3, 31, 2, 30)


def evaluate(spark, expression, data_type, *inputs):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(x,) for x in inputs])
        .select(expression)
        .collect()
    ]


def test_fold_lowercases_and_strips_only_trailing_spaces(spark):
    assert evaluate(spark, fold("x"), "string", "ÉVA  ", " Eva", "eva\t", None) == [
        "éva",
        " eva",
        "eva\t",
        None,
    ]


def test_statement_key_removes_line_breaks_and_exception_key_trims_spaces(spark):
    assert evaluate(spark, statement_key("x"), "string", " A\r\nB \n") == [" ab"]
    assert evaluate(spark, exception_key("x"), "string", " A\r\nB ", "\tA") == [
        "a\r\nb",
        "\ta",
    ]


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        ("DOM\\%", ["dom\\bob", "DOM\\"], ["dom%", "xdom\\bob"]),
        ("[a-c]%", ["Bob", "a"], ["dan", "ącki", ""]),
        ("[^a]%", ["bob", "é"], ["Ann", "", None]),
        ("a[_]b", ["a_b", "A_B  "], ["axb", "a_b\n", " a_b"]),
        ("a_b", ["a\nb", "a🔑b"], ["ab", "axxb"]),
        ("a.*(b", ["a.*(b"], ["axx(b"]),
        ("[[]x]%[a-]", ["[x]-", "[x] a"], ["x", "[x]b"]),
        ("[\\&&^]", ["\\", "&", "^"], ["a"]),
        ("%%", ["", None, "a\nb"], []),
    ],
)
def test_patterns_match_whole_names(spark, pattern, matching, others):
    actual = evaluate(
        spark, matches_pattern("x", pattern), "string", *matching, *others
    )
    assert actual == [True] * len(matching) + [False] * len(others)


@pytest.mark.parametrize("pattern", ["a[b", "a[]", "[^]", "[z-a]"])
def test_rejects_malformed_patterns(pattern):
    with pytest.raises(ValueError):
        like_pattern_to_regex(pattern)


def test_timestamps_are_truncated_to_seconds_and_unaffected_by_dst_gap(spark):
    formatted = evaluate(
        spark,
        format_time("x"),
        "timestamp_ntz",
        datetime(2024, 1, 2) - ONE_MICROSECOND,
        DST_GAP_TIME,
    )
    assert formatted == ["2024-01-01 23:59:59", "2024-03-31 02:30:00"]
    assert evaluate(
        spark, WEEKLY.to_local("x"), "timestamp_ntz", datetime(2024, 3, 31, 0, 30)
    ) == [DST_GAP_TIME]


def test_seconds_are_rounded_down(spark):
    elapsed = whole_seconds_between(lit(str(NOON)).cast("timestamp_ntz"), "x")
    assert evaluate(
        spark,
        elapsed,
        "timestamp_ntz",
        NOON + timedelta(days=30, seconds=2) - ONE_MICROSECOND,
    ) == [30 * 86400 + 1]


@pytest.mark.parametrize(
    "schedule", [WEEKLY, Schedule(DST_GAP_TIME, 1, timedelta(hours=-5))]
)
def test_schedule_conversions_round_trip(spark, schedule):
    run_ids = [-3, 0, 5]
    run_times = [schedule.time_of(run_id) for run_id in run_ids]
    assert evaluate(spark, schedule.run_time("x"), "int", *run_ids) == run_times
    assert (
        evaluate(spark, schedule.last_run("x"), "timestamp_ntz", *run_times) == run_ids
    )
    assert (
        evaluate(
            spark,
            schedule.next_run("x"),
            "timestamp_ntz",
            *(run_time - ONE_MICROSECOND for run_time in run_times),
        )
        == run_ids
    )
    assert (
        evaluate(
            spark, schedule.to_utc(schedule.to_local("x")), "timestamp_ntz", *run_times
        )
        == run_times
    )


def test_cells_escape_html_and_render_null_placeholders(spark):
    assert evaluate(
        spark, render_cell("x", "string", "left"), "string", "a<b>&amp;\"'", None
    ) == [
        "<td align=left>a&lt;b&gt;&amp;amp;\"'</td>",
        "<td align=left>n/a</td>",
    ]
    boolean_cells = evaluate(
        spark, render_cell("x", "boolean", "center"), "boolean", True, False, None
    )
    assert boolean_cells == [f"<td align=center>{digit}</td>" for digit in "100"]


def test_previews_always_end_with_truncation_marker(spark):
    previews = evaluate(
        spark, format_statement_preview("x"), "string", "🔑" * 100, "abc", None
    )
    assert previews == ["🔑" * 79 + " /cut", "abc /cut", "n/a /cut"]
