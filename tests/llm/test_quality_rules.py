"""Check counts against a Python reference, sketches against exact quantiles, and thresholds on synthetic sources."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_by_key, make_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    write_input_tables,
    documents,
    prose,
    sample_rows,
    sample_texts,
)
from tickerframe.llm import quality_rules, queries
from tickerframe.llm.frames import broadcast_if_small
from tickerframe.llm.quality_rules import (
    fit_thresholds,
    assess_documents,
    build_metric_sketches,
)


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + step
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for step in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def with_symbols(seed: int) -> str:
    return prose(seed).replace(" ", "# ", 30)


def test_counts_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "\n"], k=n)) for n in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, *sample_texts()]
    actual = collect_by_key(
        queries.quality_verdicts(
            spark, write_input_tables(tmp_path, documents=documents(spark, texts))
        ),
        "doc_id",
    )
    assert [actual[n][1:7] for n in range(len(texts))] == [
        reference_counts(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark):
    actual = collect_by_key(
        queries.quality_verdicts(spark, corpus.sample_dir("sf0.01")), "doc_id"
    )
    labelled_rows = [
        (label["quality"], actual[label["doc_id"]])
        for label in sample_rows("labels", "sf0.01")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for quality, row in labelled_rows if not quality]) < 0.1


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    texts = [*map(prose, range(200)), *map(with_symbols, range(43))]
    sources = ["web"] * 201 + ["tiny"] * 2 + [None] * 40
    assessed = assess_documents(documents(spark, texts, sources)).collect()
    rejected = {row.doc_id: row.failed_rules for row in assessed if not row.kept}
    assert rejected == dict.fromkeys([200, 201, 202], ["symbols"])


@pytest.mark.parametrize("size", [29, 30])
def test_every_language_has_thresholds_regardless_of_sample_size(spark, size):
    # The last text is deliberately corrupted and is the only document in its language.
    rows = [(n, prose(n), "en", "web") for n in range(size - 2)]
    rows += [
        (-n, with_symbols(0).upper(), lang, "web")
        for n, lang in enumerate(("en", "xx"), start=1)
    ]
    rejected = (
        assess_documents(make_df(spark, rows, DOCUMENT_SCHEMA))
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.failed_rules for row in rejected} == dict.fromkeys(
        [-1, -2], ["symbols", "capitals"]
    )


def test_filter_results_match_iqr_fences_from_exact_quartiles(spark):
    rule = quality_rules.Rule("symbols", "n_symbols", 0, fails_low=True)
    symbol_counts = np.arange(300) % 21 + 100
    symbol_counts[:40] = np.arange(40) * 6
    docs = documents(
        spark, [f"{prose(n)} {'#' * count}" for n, count in enumerate(symbol_counts)]
    )
    passed = np.array(
        [
            row.kept
            for row in assess_documents(docs, rules=[rule]).orderBy("doc_id").collect()
        ]
    )
    q1, q3 = np.quantile(symbol_counts, [0.25, 0.75], method="inverted_cdf")
    margin = np.minimum(
        symbol_counts - (4 * q1 - 3 * q3), 4 * q3 - 3 * q1 - symbol_counts
    )
    # Each fence combines seven quartile terms (e.g. 4 * Q3 - 3 * Q1), each with up to 1% sketch error.
    is_unambiguous = np.abs(margin) > 0.07 * q3
    assert (passed == (margin >= 0))[is_unambiguous].all() and (
        ~passed[is_unambiguous]
    ).sum() > 15


def test_zero_inflated_metric_uses_tail_quantile_for_threshold(spark):
    rule = quality_rules.Rule("symbols", "n_symbols", 0.1, tail=0.05)
    baseline = {
        "a": np.arange(-157, 41).clip(0),
        "b": 5 * np.arange(-157, 41).clip(0),
        "small": np.zeros(38, int),
    }
    symbol_counts = {
        source: np.append(counts, [100, 900]) for source, counts in baseline.items()
    }
    texts = [
        f"{prose(0)} {'#' * count}"
        for counts in symbol_counts.values()
        for count in counts
    ]
    docs = documents(
        spark,
        texts,
        [source for source, counts in symbol_counts.items() for _ in counts],
    )
    thresholds = fit_thresholds(build_metric_sketches(docs, [rule]), [rule])
    limits = {row.source: row.limits["symbols"].high for row in thresholds.collect()}
    fit_samples = symbol_counts | {
        "small": np.concatenate(list(symbol_counts.values()))
    }
    exact = {
        source: np.quantile(counts, 0.95, method="inverted_cdf")
        for source, counts in fit_samples.items()
    }
    # The IQR of a normal distribution is 0.41 times the range between its 5% and 95% quantiles.
    assert limits == pytest.approx(
        {source: p95 * (1 + 3 * 0.41) for source, p95 in exact.items()}, rel=0.011
    )
    rejected = (
        assess_documents(docs, thresholds, [rule])
        .filter("NOT kept")
        .select("source", "n_symbols")
    )
    assert sorted(map(tuple, rejected.collect())) == [
        ("a", 100),
        ("a", 900),
        ("b", 900),
        ("small", 900),
    ]


def test_threshold_is_inclusive(spark):
    schema = "lang string, source string, limits map<string, struct<low: double, high: double>>"
    thresholds = make_df(spark, [("en", "web", [("symbols", (0.0, 0.5))])], schema)
    assessed = assess_documents(
        documents(spark, [with_symbols(0), f"#{with_symbols(0)}"]), thresholds
    )
    assert {row.n_symbols: row.kept for row in assessed.collect()} == {
        30: True,
        31: False,
    }


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    lengths = np.random.default_rng(0).integers(10, 2000, 101).tolist()
    docs = documents(spark, [prose(n, n_words) for n, n_words in enumerate(lengths)])
    merged = build_metric_sketches(docs.filter("doc_id < 30")).union(
        build_metric_sketches(docs.filter("doc_id >= 30"))
    )
    assert (
        fit_thresholds(merged).collect()
        == fit_thresholds(build_metric_sketches(docs)).collect()
    )
    row = (
        quality_rules.sketch_quantiles(merged, "lang").filter("rule = 'length'").first()
    )
    exact = np.quantile(np.log(lengths), [0.25, 0.75], method="inverted_cdf")
    assert row.documents == 101 and [row.lower, row.upper] == pytest.approx(
        exact, rel=0.01
    )


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    docs = make_df(
        spark,
        [(None, prose(0), None, None)] * 40 + [(1, None, "en", "web")],
        DOCUMENT_SCHEMA,
    )
    filtered = quality_rules.filter_documents(
        corpus.with_clashing_columns(docs, "kept", "n_words", "limits")
    )
    corpus.assert_clashing_columns_preserved(filtered)
    assert [(row.text, row.kept) for row in filtered.collect()] == [
        (prose(0), "mine")
    ] * 40
    assert assess_documents(docs.limit(0)).collect() == []


def test_broadcasts_only_tables_within_size_limit(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100)
    assert "Broadcast" in corpus.physical_plan(df.join(broadcast_if_small(df), "id"))
    assert "Broadcast" not in corpus.physical_plan(
        df.join(broadcast_if_small(df, max_bytes=100), "id")
    )
