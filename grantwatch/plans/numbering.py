"""Row id assignment for the history tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from grantwatch.functions.text import build_comparison_keys
from grantwatch.functions.times import epoch_hour
from grantwatch.operators.ordering import (
    number_by_buckets,
    number_rows,
    number_unskewed_rows,
)
from grantwatch.tables import HistoryTable


def _tie_breaker(columns: Sequence[str]) -> Column:
    """Hash the columns into an 8-byte sort key. Sort keys are sampled and compared, so they must stay short."""
    values = (f"nvl(CAST({name} AS STRING), chr(1))" for name in columns)
    return expr(f"unhex(left(md5(concat_ws(chr(2), {', '.join(values)})), 16))")


def assign_row_ids(
    df: DataFrame,
    table: HistoryTable,
    last_ids: DataFrame | None = None,
    by_instance: bool = False,
) -> DataFrame:
    """Add a sequential ``id`` per instance, in the table's sort order and continuing after ``last_ids``.

    Set ``by_instance`` when each instance's rows are known to fit in one task.
    """
    sort_keys = build_comparison_keys(df, table.partition_by, *table.id_order)
    if table.ties_by:
        sort_keys.append(_tie_breaker(table.ties_by))
    if by_instance:
        return number_unskewed_rows(df, ["instance_id"], sort_keys, "id", last_ids)
    if table.id_order[0] == "event_time":
        hour_bucket = struct(table.partition_by, epoch_hour("event_time").alias("hour"))
        return number_by_buckets(
            df, ["instance_id"], hour_bucket, sort_keys, "id", last_ids
        )
    return number_rows(df, ["instance_id"], sort_keys, "id", after=last_ids)
