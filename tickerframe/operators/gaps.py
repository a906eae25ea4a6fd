"""Fill the gaps in each ticker's time series.

Columns are filled independently, defaulting to all non-key columns. Non-null values are preserved, no dates are added
and values never cross tickers. Only :func:`forward_fill` is free of look-ahead bias: the others use later dates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickerframe.functions.windows import date_window_sql, last_known, next_known
from tickerframe.schemas import BAR_KEY


def forward_fill(panel: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each null with the previous non-null value."""
    return panel.withColumns(
        {
            name: _fill_from_sources(name, last_known)
            for name in _resolve_columns(panel, columns)
        }
    )


def backward_fill(panel: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each null with the next non-null value."""
    return panel.withColumns(
        {
            name: _fill_from_sources(name, next_known)
            for name in _resolve_columns(panel, columns)
        }
    )


def interpolate_linear(
    panel: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Linearly interpolate nulls in numeric columns by row position.

    Trailing nulls are forward-filled, and leading nulls stay null.
    """
    return _interpolate(
        panel,
        _numeric_columns(panel, _resolve_columns(panel, columns)),
        fill_leading=False,
        others={},
    )


def fill_gaps(
    panel: DataFrame, columns: Sequence[str] | None = None, series: str = "ticker"
) -> DataFrame:
    """Interpolate numeric columns, then forward-fill and backward-fill any remaining nulls.

    ``series`` is a comma-separated list of the partition columns that identify a series.
    """
    selected = _resolve_columns(panel, columns)
    numeric_cols = _numeric_columns(panel, selected)
    others = {
        name: _fill_from_sources(name, last_known, next_known, series=series)
        for name in selected
        if name not in numeric_cols
    }
    return _interpolate(
        panel, numeric_cols, fill_leading=True, others=others, series=series
    )


def _fill_from_sources(
    name: str, *sources: Callable[[str, str], Column], series: str = "ticker"
) -> Column:
    return F.coalesce(
        _quote_identifier(name),
        *[source(_quote_identifier(name), series) for source in sources],
    )


def _interpolate(
    panel: DataFrame,
    numeric_cols: Sequence[str],
    fill_leading: bool,
    others: Mapping[str, Column],
    series: str = "ticker",
) -> DataFrame:
    """Interpolate ``numeric_cols`` and apply the expressions in ``others`` in the same pass over each series."""
    endpoints, fill_exprs = {}, {}
    for i, name in enumerate(numeric_cols):
        value = _quote_identifier(name)
        x0, y0, end = f"_x0_{i}", f"_y0_{i}", f"_end_{i}"
        endpoints[x0] = last_known(f"if({value} IS NULL, NULL, _row)", series)
        endpoints[y0] = last_known(value, series)
        endpoints[end] = next_known(
            f"if({value} IS NULL, NULL, named_struct('x', _row, 'y', {value}))", series
        )
        interpolated = f"{y0} + ({end}.y - {y0}) * (_row - {x0}) / ({end}.x - {x0})"
        leading_value = f"{end}.y" if fill_leading else "NULL"
        fill_exprs[name] = F.expr(
            f"coalesce({value}, {interpolated}, {y0}, {leading_value})"
        )
    return (
        panel.withColumn(
            "_row", F.expr(f"row_number() OVER ({date_window_sql(series)})")
        )
        .withColumns({**endpoints, **others})
        .withColumns(fill_exprs)
        .drop("_row", *endpoints)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _resolve_columns(panel: DataFrame, columns: Sequence[str] | None) -> Sequence[str]:
    return (
        [name for name in panel.columns if name not in BAR_KEY]
        if columns is None
        else columns
    )


def _numeric_columns(panel: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name in columns if isinstance(panel.schema[name].dataType, NumericType)
    ]
