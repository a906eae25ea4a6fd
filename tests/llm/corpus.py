"""Synthetic documents and helpers for testing the corpus operators."""

import os
import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul \u212aelvin straße 東京 😀😀",
    "no\u00a0break\u2028here\x0bvertical\x0cfeed\x00nul\x1cseparator",
    "same line\nsame line\r\nsame line\n\n\nsame line\n",
    "again and again " * 4000,
    "x" * 30_000,
]

# Column names that the operators use internally, or that need quoting.
CLASHING_NAMES = (
    "row",
    "words",
    "key",
    "group",
    "count",
    "size",
    "lane",
    "draw",
    "lines",
    "split",
    "host",
    "a.b",
)


def prose(seed: int, words: int = 60) -> str:
    """Generate one line of random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "di",
        "el",
        "fa",
        "gor",
        "hu",
        "in",
        "jo",
        "ka",
        "lum",
        "mi",
        "no",
        "pe",
        "ru",
    ]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
        ).capitalize()
        + "."
    )


def documents(spark, texts, sources=None) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", sources[doc_id] if sources else "web")
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_cols)]
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def write_input_tables(tables_dir, **tables: DataFrame) -> str:
    """Write each DataFrame as a Parquet file in ``tables_dir`` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def sample_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def sample_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def sample_texts() -> list[str]:
    return [row["text"] for row in sample_rows("documents")]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
