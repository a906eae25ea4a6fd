"""Select price records that are complete in every column for modelling, and report why the rest were dropped."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.errors import InputError
from tickerframe.operators.cleaning import drop_incomplete_rows
from tickerframe.parallelism import run_concurrently
from tickerframe.plans.ingest import validate_files, store_features
from tickerframe.sources.price_files import (
    FILE_COLUMNS,
    STANDARD_LAYOUT,
    FileLayout,
    count_records,
)
from tickerframe.sources.stored_table import store

# Which extra columns must be non-null in a row: those of its own file, or those of all loadable files.
COLUMN_SCOPES = ("file", "folder")


@dataclass(frozen=True)
class UsableRecords:
    """The stored ``usable_rows`` for the chosen scope, with indicators and extra columns, and a row count report.

    ``accounting`` has one row per non-empty ticker and ``column_scope``. Each of its ``n_records`` is counted in the
    first matching category: ``n_undated``, ``n_superseded`` (by a later record for the same date), ``n_too_old``,
    ``n_incomplete`` (null in a standard column or indicator), ``n_lacking_further`` or ``n_usable``.
    """

    accounting: DataFrame
    usable_rows: DataFrame


def prepare_usable_records(
    files: DataFrame,
    as_of: datetime.date,
    output: str,
    scope: str = "file",
    years: int | None = 10,
    layout: FileLayout = STANDARD_LAYOUT,
) -> UsableRecords:
    """Build features and store the rows that are complete for ``scope``. Columns do not need to be declared."""
    _require_scope(scope)
    validated = validate_files(files, output, layout=layout)
    predicates = {
        name: has_required_extra_values(validated.inventory, name, layout)
        for name in COLUMN_SCOPES
    }
    features = store_features(validated.files, as_of, output, years, layout)
    raw_counts = count_records(validated.files, layout)
    return UsableRecords(
        *run_concurrently(
            lambda: store(
                _build_row_count_report(raw_counts, features, predicates),
                f"{output}/accounting",
            ),
            lambda: store(
                drop_incomplete_rows(features).filter(predicates[scope]),
                f"{output}/usable_rows",
            ),
        )
    )


def has_required_extra_values(
    inventory: DataFrame, scope: str, layout: FileLayout = STANDARD_LAYOUT
) -> Column:
    """Return a predicate for rows whose gap-filled ``further_columns`` have every value that ``scope`` requires.

    A file's columns are a subset of the folder's, so comparing counts is enough and avoids collecting the names.
    """
    _require_scope(scope)
    is_filled = F.forall(
        F.map_values("further_columns"),
        lambda value: _any_not_null(value, ("number_value", "text_value")),
    )
    if scope == "file":
        return is_filled
    extra_columns = F.array_except(
        "column_names", F.lit([*FILE_COLUMNS, *layout.other_numbers])
    )
    return is_filled & (
        F.size("further_columns")
        == inventory.select(F.explode(extra_columns)).distinct().count()
    )


def _require_scope(scope: str) -> None:
    if scope not in COLUMN_SCOPES:
        raise InputError(
            f"The scope must be {' or '.join(COLUMN_SCOPES)}, not {scope!r}"
        )


def _any_not_null(struct: Column, fields: Sequence[str]) -> Column:
    return F.greatest(*[struct[name].isNotNull() for name in fields])


def _build_row_count_report(
    raw_counts: DataFrame, features: DataFrame, predicates: dict[str, Column]
) -> DataFrame:
    is_complete = F.least(*map(F.isnotnull, features.columns))
    feature_counts = features.groupBy("ticker").agg(
        F.count("*").alias("recent"),
        F.count_if(is_complete).alias("complete"),
        *[
            F.count_if(is_complete & predicate).alias(scope)
            for scope, predicate in predicates.items()
        ],
    )
    id_columns = ["ticker", "n_records", "dated", "days", "recent", "complete"]
    return (
        raw_counts.join(feature_counts, "ticker", "left")
        .fillna(0)
        .unpivot(id_columns, list(predicates), "column_scope", "n_usable")
        .selectExpr(
            "ticker",
            "column_scope",
            "n_records",
            "n_records - dated AS n_undated",
            "dated - days AS n_superseded",
            "days - recent AS n_too_old",
            "recent - complete AS n_incomplete",
            "complete - n_usable AS n_lacking_further",
            "n_usable",
        )
    )
