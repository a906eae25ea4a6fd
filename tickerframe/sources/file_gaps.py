"""Missing-value reports for price files, built from a materialized inventory with value counts.

A column absent from a file counts as missing in all of its records. A dense report would need a row for every
combination of ticker and column name. Files with the same columns also lack the same ones, so :class:`GapReport`
stores each header layout once and grows only with the size of the files' own headers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.session import materialize
from tickerframe.sources.price_files import build_inventory


@dataclass(frozen=True)
class GapReport:
    """Missing-value counts for valid files, covering all columns except ``Date``.

    * ``header_layouts``: each distinct set of ``column_names``, ignoring order, with its file and record counts.
    * ``file_layouts``: each ticker's ``layout_id`` and ``n_records``.
    * ``missing_values``: for each ticker with records, ``n_missing`` per column of its own file.
    """

    header_layouts: DataFrame
    file_layouts: DataFrame
    missing_values: DataFrame

    def column_coverage(self) -> DataFrame:
        """Return the number of layouts and files containing each column, and its ``n_missing`` across all files.

        ``n_missing`` includes ``n_absent``, the number of records in files that lack the column.
        """
        by_column = self.header_layouts.withColumn(
            "column_name", F.explode("column_names")
        ).groupBy("column_name")
        coverage = by_column.agg(
            F.count("*").alias("n_layouts"),
            *[F.sum(c).alias(c) for c in ("n_files", "n_records")]
        )
        missing_counts = self.missing_values.groupBy("column_name").agg(
            F.sum("n_missing").alias("n_gaps")
        )
        return (
            coverage.join(missing_counts, "column_name", "left")
            .withColumn(
                "n_absent",
                self.file_layouts.agg(F.sum("n_records")).scalar() - F.col("n_records"),
            )
            .withColumn("n_missing", F.col("n_absent") + F.coalesce("n_gaps", F.lit(0)))
            .drop("n_records", "n_gaps")
        )

    def of_ticker(self, ticker: str) -> DataFrame:
        """Return one ticker's ``missing_values``, including columns that appear only in other files."""
        matches_ticker = F.col("ticker") == ticker
        (n_records,) = (
            self.file_layouts.filter(matches_ticker).agg(F.sum("n_records")).first()
        )
        ticker_counts = self.missing_values.filter(matches_ticker)
        absent = (
            self.column_coverage()
            .join(ticker_counts, "column_name", "left_anti")
            .filter(F.lit(bool(n_records)))
        )
        return ticker_counts.union(
            absent.select(
                F.lit(ticker), "column_name", F.lit(n_records), F.lit(n_records)
            )
        )


def report_gaps(inventory: DataFrame) -> GapReport:
    """Group files by header layout and count missing values, without generating rows for absent columns."""
    valid = inventory.filter(F.col("status") == "ok").withColumn(
        "column_names", F.array_sort("column_names")
    )
    valid = valid.withColumn(
        "layout_id", F.left(F.sha2(F.to_json("column_names"), 256), F.lit(32))
    )
    n_files = F.count_distinct("ticker").alias("n_files")
    counts = valid.select(
        "ticker", "n_records", F.explode("present").alias("column_name", "n_present")
    )
    n_records = F.sum("n_records").alias("n_records")
    n_missing = F.sum(F.col("n_records") - F.col("n_present")).alias("n_missing")
    return GapReport(
        header_layouts=valid.groupBy("layout_id", "column_names").agg(
            n_files, n_records
        ),
        file_layouts=valid.groupBy("ticker", "layout_id").agg(n_records),
        missing_values=counts.filter(F.col("n_records") > 0)
        .groupBy("ticker", "column_name")
        .agg(n_records, n_missing),
    )


def count_values(files: DataFrame) -> DataFrame:
    """Build and materialize the inventory of value counts used by the reports, in one pass over the text."""
    return materialize(build_inventory(files, count_values=True).drop("file_text"))


def missing_values(files: DataFrame, n_buckets: int = 1024) -> DataFrame:
    """Return dense missing-value counts: one row per ticker with records and per column found in any valid file.

    Column names are replicated across ``n_buckets`` hash buckets for the join, so their number need not be small.
    With many columns the result is large, and :func:`report_gaps` gives the same information in far fewer rows.
    """
    inventory = count_values(files)
    names = inventory.select(
        F.explode(F.map_keys("present")).alias("column_name")
    ).distinct()
    names = names.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    bucketed = inventory.filter(F.col("n_records") > 0).withColumn(
        "bucket", F.pmod(F.hash("ticker"), F.lit(n_buckets))
    )
    n_missing = F.col("n_records") - F.coalesce(
        F.try_element_at("present", "column_name"), F.lit(0)
    )
    return (
        bucketed.join(names, "bucket")
        .groupBy("ticker", "column_name")
        .agg(F.sum("n_records").alias("n_records"), F.sum(n_missing).alias("n_missing"))
    )
