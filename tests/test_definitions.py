"""Smoke tests for queries that have no reference SQL definition.

Each query runs on three fleets: a sample, an edge-case dataset planned as if it were large, and an empty dataset.
"""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from grantwatch.cli import QUERIES
from grantwatch.definitions import list_definition_names
from tests.odd_fleet import write_edge_case_exports
from tests.support import write_exports

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

_executed_dfs: ContextVar[list[DataFrame]] = ContextVar("executed")


@pytest.fixture(scope="module")
def recording():
    """Record every DataFrame a query collects or writes, since its final plan omits the intermediate plans."""

    def with_recording(action):
        def wrapper(df):
            _executed_dfs.get([]).append(df)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "collect", with_recording(DataFrame.collect))
        patch.setattr(
            DataFrame, "write", property(with_recording(DataFrame.write.fget))
        )
        yield


def find_forbidden_operators(dfs):
    plans = [df._jdf.queryExecution().sparkPlan().toString() for df in dfs]
    return [
        operator
        for operator in FORBIDDEN_OPERATORS
        if any(operator in plan for plan in plans)
    ]


@pytest.fixture(scope="module")
def fleets(spark, spark_as_deployed, spark_as_if_huge, data_dir, tmp_path_factory):
    return {
        "sample": (spark_as_deployed, str(data_dir / "sf0.001")),
        "odd": (
            spark_as_if_huge,
            write_edge_case_exports(tmp_path_factory.mktemp("odd")),
        ),
        "empty": (spark, write_exports(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def answers(request, fleets, recording):
    """Run the selected queries in a thread pool, since each spends most of its time waiting on data this small."""

    def run_query(name, fleet):
        _executed_dfs.set(dfs := [])
        result_df = QUERIES[name](*fleets[fleet])
        records = result_df.collect()
        assert find_forbidden_operators(dfs) == []
        return result_df, records

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["fleet"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_definition_names()]
)
def test_queries_without_sql_definition_return_rows_iff_input_is_nonempty(
    answers, name, fleet
):
    _, records = answers[name, fleet].result()
    has_grand_total = name == "approx_distinct_actors"
    assert bool(records) == (fleet != "empty" or has_grand_total)
