"""Tests that approximate quantiles meet their rank error bound and that the distributed median is exact."""

import numpy as np
import pytest
from pytest import approx

from tests.helpers import collect_by_key, make_df, run_sql
from tickerframe.operators.quantiles import exact_medians
from tickerframe.operators.rankings import RETURN_QUANTILES
from tickerframe.operators.scoring import ERROR_QUANTILES
from tickerframe.queries import indicators_sql, inputs_sql, rankings, scoring

RETURNS_SQL = f"SELECT {inputs_sql.TRADE_MONTH} AS name, daily_return AS x FROM ({indicators_sql.DAILY_RETURN})"
ERRORS_SQL = f"""
    WITH {inputs_sql.PREDICTIONS_CTE}
    SELECT model_name AS name, 100 * abs((actual - predicted) / nullif(actual, 0)) AS x FROM predictions"""


@pytest.mark.parametrize(
    ("query", "statement", "quantiles"),
    [
        pytest.param(
            rankings.approx_return_quantiles,
            RETURNS_SQL,
            RETURN_QUANTILES,
            id="returns",
        ),
        pytest.param(
            scoring.approx_error_quantiles, ERRORS_SQL, ERROR_QUANTILES, id="errors"
        ),
    ],
)
def test_approx_quantiles_are_within_rank_error_bound(
    spark, data_dir, query, statement, quantiles
):
    groups = run_sql(
        f"SELECT name, list(x) AS xs FROM ({statement}) WHERE x IS NOT NULL GROUP BY name",
        data_dir,
    )
    estimates = query(spark, data_dir)
    estimates = collect_by_key(estimates, estimates.columns[0])
    assert len(estimates) == len(groups)
    for group in groups.to_pylist():
        values = np.sort(group["xs"])
        row = estimates[group["name"]]
        assert row[1] == len(values) and list(row[2:]) == sorted(row[2:])
        for name, quantile in quantiles.items():
            ranks = 1 + np.flatnonzero(
                np.isclose(values, row[name], rtol=1e-12, atol=1e-12)
            )
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.0002 * len(values) + 1
            )


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(accuracy)
    groups = {
        str(size): rng.lognormal(size=size)
        for size in (*range(1, 40), 100, 101, 5000, 5001)
    }
    groups["repeats"] = np.repeat([1.0, 2.0], 500)
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("2", None),
        ("none", None),
    ]
    medians_df = exact_medians(
        make_df(spark, rows, "name string, x double").repartition(7),
        "name",
        "x",
        accuracy,
    )
    assert dict(medians_df.collect()) == approx(
        {name: np.median(values) for name, values in groups.items()}, rel=1e-14
    )
