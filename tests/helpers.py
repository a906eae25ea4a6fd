"""Test helpers for building small DataFrames and comparing results."""

import datetime
import math
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerframe.schemas import TABLE_SCHEMAS

PREDICTION_SCHEMA = "ticker string, model_name string, target_date date, actual double, predicted double"


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def weekdays(count: int, start: str = "2020-01-01") -> list[datetime.date]:
    return np.busday_offset(start, np.arange(count), roll="forward").tolist()


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, accepting integers in double columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_panel(spark, start: str = "2020-01-01", **closes) -> DataFrame:
    """Create a price panel from each ticker's closes on consecutive weekdays, with a constant volume of 100."""
    rows = [
        (ticker, date, close, 100)
        for ticker, series in closes.items()
        for date, close in zip(weekdays(len(series), start), series, strict=True)
    ]
    return make_df(
        spark,
        rows[::-1],
        "ticker string, trade_date date, close_price double, volume double",
    )


def make_predictions(spark, actual, ticker: str = "a", **predicted) -> DataFrame:
    """Create a DataFrame of each named model's predictions for the same actual closes, skipping None forecasts."""
    rows = [
        (ticker, model, date, price, forecast)
        for model, series in predicted.items()
        for date, price, forecast in zip(
            weekdays(len(actual)), actual, series, strict=True
        )
        if forecast is not None
    ]
    return make_df(spark, rows[::-1], PREDICTION_SCHEMA)


def collect_column(
    df: DataFrame, column: str, ticker: str | None = None, order: str = "trade_date"
) -> list:
    """Collect a column's values sorted by ``order``, optionally filtered to one ticker."""
    rows = [row for row in df.collect() if ticker is None or row.ticker == ticker]
    return [row[column] for row in sorted(rows, key=lambda row: row[order])]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def count_scanned_rows(spark, action: Callable, location: str) -> int:
    """Run ``action`` and count the rows output by Parquet scans whose path contains ``location``."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    listener_bus.waitUntilEmpty()
    first_execution_id = (
        store.executionsList().last().executionId() + 1
        if store.executionsCount()
        else 0
    )
    action()
    listener_bus.waitUntilEmpty()
    total = 0
    for execution_id in range(
        first_execution_id, store.executionsList().last().executionId() + 1
    ):
        pairs = store.executionMetrics(execution_id).mkString("|").split("|")
        metric_values = dict(pair.split(" -> ", 1) for pair in pairs if pair)
        metric_ids = {
            str(metric.accumulatorId())
            for node in as_list(store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan parquet") and location in node.desc()
            for metric in as_list(node.metrics())
            if metric.name() == "number of output rows"
        }
        total += sum(
            int(metric_values.get(metric_id, "0").replace(",", ""))
            for metric_id in metric_ids
        )
    return total


def get_last_write_plan(spark, location: str) -> str:
    """Return the physical plan of the latest write to a path starting with ``location``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(
        plan
        for plan in plans
        if f"Arguments: file:{location}" in plan and "WriteFiles" in plan
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, rel: float = 1e-9, abs: float = 1e-9) -> None:
    """Assert that DataFrames, Arrow tables or lists of tuples match, ignoring row order, with a float tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = row == expected_row or all(
            _is_close(a, b, rel, abs) for a, b in zip(row, expected_row, strict=True)
        )
        assert is_match, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(a, b, rel: float, abs: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs)
    return a == b


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[values.to_pylist() for values in rows.columns], strict=True)

    def sort_key(row):
        non_floats = [
            str(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
