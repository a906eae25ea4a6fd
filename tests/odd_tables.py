"""Small input tables of edge-case rows. All tickers, prices and malformed files are synthetic test data."""

import datetime
import math
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import day, weekdays
from tickerframe.schemas import ARIMA, BAR_NUMERIC_COLUMNS, FOREST, LINEAR

NAN, INF = math.nan, math.inf
NOON = datetime.datetime(2025, 7, 1, 12, tzinfo=datetime.UTC)
HEADER = "Date,Open,High,Low,Close,Volume,Venue"


def write_edge_case_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    tables = {
        "price_files": _price_files(rng),
        "daily_bars": _daily_bars(rng),
        "bar_updates": _bar_updates(),
        "model_forecasts": _model_forecasts(rng),
        "forecast_paths": _forecast_paths(),
    }
    for name, rows in tables.items():
        shuffled = pa.Table.from_pylist(rows).take(rng.permutation(len(rows)))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def walk(rng, n_days: int, start_price: float = 50.0) -> list[float]:
    """Generate a geometric random walk of prices, rounded to whole cents."""
    return np.round(
        start_price * np.exp(np.cumsum(rng.normal(0, 0.02, n_days))), 2
    ).tolist()


def _with_overrides(values: list, overrides: dict) -> list:
    return [overrides.get(index, value) for index, value in enumerate(values)]


def _daily_bars(rng) -> list[dict]:
    shared_closes = _with_overrides(walk(rng, 70), {30: 900.0})
    closes = {
        "zqxfund.us": walk(rng, 330),
        "gaps": _with_overrides(
            walk(rng, 120), {0: None, 1: NAN, 50: INF, 51: -INF, 118: None, 119: NAN}
        ),
        "long gap": _with_overrides(walk(rng, 150), dict.fromkeys(range(40, 95))),
        "zero and negative": _with_overrides(
            walk(rng, 110), {10: 0.0, 11: 0.0, 60: -1.0, 100: 0.0, 109: -2.0}
        ),
        "halted": _with_overrides(walk(rng, 130), dict.fromkeys(range(50, 90), 12.24)),
        "tenfold start": _with_overrides(walk(rng, 80), {4: 500.0}),
        "constant": [39.28] * 60,
        "all zero": [0.0] * 40,
        "no close": [None] * 40,
        "one step": [10.0] * 20 + [10.5] * 40,
        "straight": [round(1000 + 0.01 * step, 2) for step in range(70)],
        "almost straight": [round(20 + math.pi / 10 * step, 2) for step in range(200)],
        "curved": [round(20 + 0.01 * step**2, 2) for step in range(50)],
        "zigzag": [10.1, 10.3] * 30,
        "cycle": [10.0, 12.0, 11.0, 15.0, 13.0, 17.0] * 10,
        "twin": shared_closes,
        "Twin": shared_closes,
        "twin ": shared_closes,
        "twiné": walk(rng, 45),
        "Ａ": walk(rng, 3),
        "\U0001f4c8": walk(rng, 3),
        "": walk(rng, 2),
        **{
            f"short {days}": walk(rng, days)
            for days in (1, 2, 5, 6, 7, 8, 9, 11, 13, 14, 15, 16, 26, 31, 32, 33)
        },
    }
    start_dates = {
        "zqxfund.us": "2015-01-05",
        "long gap": "2015-03-02",
        "twiné": "2013-01-01",
    }
    ids, bars = count(100, 3), []

    def add_bar(ticker, date, close, **overrides):
        defaults = {
            name: round(float(rng.uniform(5, 60)), 2) for name in BAR_NUMERIC_COLUMNS
        }
        values = {**defaults, "close_price": close, "venue": "NORTHQ", **overrides}
        bars.append(
            {
                "bar_id": next(ids),
                "ticker": ticker,
                "trade_date": date,
                **values,
                "received_at": NOON,
            }
        )

    for _ in range(1000):
        add_bar("zqxfund.us", day("2015-07-01"), float(rng.integers(40, 60)))
    for ticker, series in closes.items():
        for i, date in enumerate(
            weekdays(len(series), start_dates.get(ticker, "2024-11-01"))
        ):
            if rng.random() < 0.05:
                add_bar(ticker, date, 77.0, venue="OLDQ")
            nulls = {
                name: None
                for name in ("open_price", "volume", "venue")
                if rng.random() < 0.1
            }
            add_bar(
                ticker,
                date,
                series[i],
                **({"volume": 0.0} if ticker == "halted" and 50 <= i < 90 else nulls),
            )
    for date, close in zip(weekdays(50), walk(rng, 50), strict=True):
        add_bar("no venue", date, close, venue=None)
        add_bar("empty venue", date, close, venue="" if date.day % 2 else None)
    for date, close in zip(weekdays(400)[::23], walk(rng, 18), strict=True):
        add_bar("sparse", date, close)
    add_bar("undated", None, 5.0)
    add_bar("gaps", None, 5.0)
    return bars + bars[::37]


def _bar_updates() -> list[dict]:
    updates = [
        ("gaps", "2024-11-01", 48.0),
        ("gaps", "2025-07-01", 51.0),
        ("gaps", "2025-07-01", 52.0),
        ("long gap", "2015-05-20", 80.0),
        ("halted", "2025-05-01", NAN),
        ("halted", "2025-04-30", None),
        ("constant", "2025-07-02", 0.0),
        ("short 6", "2024-11-01", INF),
        ("short 6", "2024-11-04", None),
        ("short 7", "2024-11-05", None),
        ("short 7", "2024-11-05", 49.0),
        ("newly listed", "2025-07-03", 9.0),
        ("twin", None, 1.0),
        *[("zqxfund.us", "2025-07-01", 40.0 + version) for version in range(10)],
    ]
    rows = [
        {
            "update_id": update_id,
            "ticker": ticker,
            "trade_date": date and day(date),
            **{
                "volume": 7.0,
                "close_price": close,
                "open_price": NAN,
                "high_price": 60.0,
                "low_price": 4.0,
            },
            "open_interest": 0,
            "received_at": NOON,
        }
        for update_id, (ticker, date, close) in enumerate(updates, start=-3)
    ]
    return rows + rows[::4]


def _model_forecasts(rng) -> list[dict]:
    ids, rows = count(1), []

    def add_forecasts(ticker, model, actual, predicted, dates=None):
        for date, price, forecast in zip(
            dates or weekdays(len(actual)), actual, predicted, strict=True
        ):
            values = {
                "origin_date": day("2019-12-31"),
                "target_date": date,
                "actual": price,
                "predicted": forecast,
            }
            rows.append(
                {
                    "forecast_id": next(ids),
                    "ticker": ticker,
                    "model_name": model,
                    **values,
                    "logged_at": NOON,
                }
            )

    def add_noise(prices):
        return (np.array(prices) * rng.normal(1, 0.03, len(prices))).tolist()

    prices = walk(rng, 60)
    add_forecasts(
        "busy", LINEAR, [50.0] * 400, add_noise([50.0] * 400), [day("2020-01-06")] * 400
    )
    for ticker in ("busy", "plain", "Plain"):
        for offset, model in enumerate((LINEAR, FOREST, ARIMA, "Desk Estimate")):
            add_forecasts(
                ticker,
                model,
                prices[offset:],
                add_noise(prices[offset:]),
                weekdays(60)[offset:],
            )
    add_forecasts(
        "plain",
        ARIMA,
        [NAN, 50.0, None, INF],
        [50.0, None, 50.0, 50.0],
        weekdays(4, "2020-02-03"),
    )
    tied_predictions = add_noise(prices[:20])
    for model in ("arima", ARIMA, FOREST, "Zeta"):
        add_forecasts("tied", model, prices[:20], tied_predictions)
    for model in ("arima", "Zeta"):
        add_forecasts("tied others", model, prices[:20], tied_predictions)
        add_forecasts("perfect", model, prices[:5], prices[:5])
    add_forecasts("perfect", LINEAR, prices[:5], tied_predictions[:5])
    add_forecasts(
        "zero and negative",
        FOREST,
        [10.0, 0.0, -1.0, 11.0, 11.0, 12.0],
        [11.0, 1.0, 1.0, 10.0, 11.0, 13.0],
    )
    add_forecasts("never positive", ARIMA, [0.0, -1.0], [1.0, 1.0])
    add_forecasts(
        "on the threshold",
        LINEAR,
        [100.0, 100.0, 100.0, 100.0],
        [101.0, 101.5, 99.0, 98.5],
    )
    add_forecasts(
        "holds throughout", LINEAR, prices[:30], [2 * price for price in prices[:30]]
    )
    add_forecasts("single", ARIMA, [5.0], [6.0])
    add_forecasts("disjoint", LINEAR, prices[:3], tied_predictions[:3])
    add_forecasts(
        "disjoint", FOREST, prices[:3], tied_predictions[:3], weekdays(3, "2021-01-01")
    )
    add_forecasts("withdrawn", LINEAR, [5.0], [6.0])
    add_forecasts("withdrawn", LINEAR, [5.0], [NAN])
    add_forecasts("undated", "Desk Estimate", [5.0], [6.0], [None])
    return rows + rows[::17]


def _forecast_paths() -> list[dict]:
    paths = [
        ("gaps", "2024-10-01", [50.0] * 200),
        ("gaps", "2024-11-09", [50.0, None, NAN, INF, 51.0]),
        ("gaps", "2024-11-09", [50.0, None, NAN, INF, 51.0]),
        ("gaps", "2030-01-01", [50.0]),
        ("gaps", None, [50.0]),
        ("gaps", "2024-12-02", None),
        ("gaps", "2024-12-02", []),
        ("all zero", "2024-11-01", [1.0] * 3),
        ("zero and negative", "2024-11-12", [40.0] * 8),
        ("no close", "2024-11-01", [1.0]),
        ("unknown", "2024-11-01", [1.0]),
        *[("zqxfund.us", "2015-06-30", [45.0 + run] * 150) for run in range(6)],
    ]
    return [
        {
            "path_id": path_id,
            "ticker": ticker,
            "origin_date": origin and day(origin),
            "predicted_closes": closes,
        }
        for path_id, (ticker, origin, closes) in enumerate(paths)
    ]


def _price_files(rng) -> list[dict]:
    def make_csv(closes, start="2024-01-01", line_end="\n"):
        records = [
            f"{date},{close},{close},{close},{close},{rng.integers(100, 999)},HARBQ"
            for date, close in zip(weekdays(len(closes), start), closes, strict=True)
        ]
        return line_end.join([HEADER, *records, ""])

    files = {
        "zqxcorp.us.txt": make_csv(
            _with_overrides(walk(rng, 320), {5: "", 200: "NA", 201: "inf"}),
            "2015-02-02",
        ),
        "^dow x+y%20[1].txt": "\ufeff" + make_csv(walk(rng, 80), line_end="\r\n"),
        "_under.txt": make_csv(walk(rng, 60)).replace("\n", "\n\n"),
        "double.txt.txt": make_csv(walk(rng, 31)),
        "ü株.txt": make_csv(walk(rng, 33)),
        "fallback.txt": make_csv(walk(rng, 40)),
        "straight.txt": make_csv([10 + step / 4 for step in range(70)]),
        "negative.txt": make_csv([-close for close in walk(rng, 70)]),
        "old.txt": make_csv(walk(rng, 50), "2012-01-03"),
        "reordered.txt": "Volume,Close,OpenInt,Date\n7,+5.1,0,2024-01-03\n8, 1.25e1 ,,2024-01-02\n9,6,N/A,2024-01-03",
        "quoted.txt": '"Date","Close","Venue","Remark"\n"2024-01-02","12,400","A ""B""","x,\ny"\n2024-01-03,.5,NA,""\n',
        "equal names.txt": "Date,Close,Close,,close\n2024-01-02,1,2,3,4\n2024-01-03,,2\n",
        "bad dates.txt": (
            "Close,Date\n1,2024-02-30\n2,2024-1-2\n3, 2024-01-02\n4,\n5\n \nClose,Date\n6,2024-01-02T00:00\n"
        ),
        "bad numbers.txt": f'{HEADER}\n2024-01-02,1d,0x1p3,1e999,3.1K,NaN,\n2024-01-03,5.,-0,1_0,\t1,e5,5" disk\n',
        "header only.txt": "Date,Unused\n",
        "empty.txt": "",
        "blank lines.txt": "\ufeff\r\n\n",
        "unreadable.txt": None,
        "prose.txt": "nothing to see here.\n",
        "semicolons.txt": "Date;Close\n2024-01-02;1\n",
        "lower case.txt": "date,close\n2024-01-02,1,2\n",
        "long record.txt": "Date,Close,Lost\n2024-01-02,1\n2024-01-03,1,2,\n",
        "open quote.txt": 'Date,Close\n2024-01-02,1\n2024-01-03,"2\n2024-01-04,3\n',
        **dict.fromkeys(
            (
                ".hidden.txt",
                ".txt",
                "old/nested.txt",
                "upper.TXT",
                "a.csv",
                "a.txt.bak",
            ),
            make_csv([1.0, 2.0]),
        ),
    }
    return [
        {"file_path": path, "modified_at": NOON, "file_text": content}
        for path, content in files.items()
    ]
