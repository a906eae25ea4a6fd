"""Quality rules whose thresholds adapt to each language and source.

Metrics are computed for every document and summarised per language and source in quantile sketches with
logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). A sketch holds a few hundred counts and merges by
summation, so sketches can be partially aggregated before the shuffle and merged across sources and runs with
identical results. Thresholds are outlier bounds around a group's quartiles or tail quantiles, and are joined back
to the documents.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.llm.batches import TextBatch, map_text_batches, sizes_to_offsets
from tickerframe.llm.frames import broadcast_if_small, nest_input_columns, text_or_empty
from tickerframe.session import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
RESULT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "failed_rules", "kept")

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
QUARTILE = 0.25

# Ratio between consecutive sketch buckets, which bounds the relative error of a quantile at 1%.
_BUCKET_GROWTH = 1.02
# Smaller values, including zero, are clamped into a single bucket.
_MIN_VALUE = 1e-6
# Tails are widened to exclude this many documents; otherwise a few outliers would set their own threshold.
_MIN_TAIL_COUNT = 3


class Rule(NamedTuple):
    """A non-negative metric, as a SQL expression over ``COUNT_COLUMNS``, and the sides on which outliers fail.

    A group's typical range lies between the ``tail`` and ``1 - tail`` quantiles. Quartiles are the most robust to
    outliers, but are uninformative for a metric that is mostly zero. The group's spread is the interquartile range
    (IQR) of a normal distribution with those quantiles, floored at ``min_spread``. Without the floor, a group whose
    typical documents all have the same value would reject the slightest deviation.
    """

    name: str
    measure: str
    min_spread: float
    fails_low: bool = False
    fails_high: bool = True
    tail: float = QUARTILE


RULES = (
    Rule("length", "ln(n_words)", 0.7, fails_low=True, fails_high=False),
    Rule("word_length", "word_chars / n_words", 0.2, fails_low=True, tail=0.1),
    # Markup and spam are too common for a smaller tail fraction to exclude them.
    Rule("symbols", "n_symbols / n_words", 0.04),
    Rule("capitals", "n_capitals / word_chars", 0.005, tail=0.005),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.04, tail=0.005),
    Rule("repeated_words", "n_repeat_words / n_words", 0.02, tail=0.005),
)


def assess_documents(
    docs: DataFrame, thresholds: DataFrame | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text, ``base_failed``, the names of its ``failed_rules``, and ``kept``.

    A text fails the base check if it has fewer than ``MIN_WORDS`` words, or if more than ``MAX_REPEAT_PERCENT`` of
    them are in repeated n-grams. Other texts are checked against the thresholds for their ``lang`` and ``source``,
    which are fitted on ``docs`` if not provided. Documents are scanned once to fit and once to assess, and are not
    shuffled as long as the thresholds are small enough to broadcast.

    Null or empty texts have all-zero counts and fail the base check. A null language or source is a valid group key,
    and groups missing from the provided thresholds pass every rule. Bounds are inclusive. Duplicate rows are counted
    separately and get the same result, and empty input returns an empty DataFrame. Existing ``RESULT_COLUMNS`` are
    overwritten; all other columns are preserved regardless of name.
    """
    if thresholds is None:
        thresholds = fit_thresholds(build_metric_sketches(docs, rules), rules)
    limits = broadcast_if_small(
        materialize(
            thresholds.select(F.struct("lang", "source").alias("group"), "limits")
        )
    )
    bounds_by_rule = {rule: F.col("limits")[rule.name] for rule in rules}
    violations = [
        F.when(~_rule_metric(rule).between(bounds.low, bounds.high), rule.name)
        for rule, bounds in bounds_by_rule.items()
    ]
    failed_rules = F.when(F.col("base_failed"), F.array(F.lit("base"))).otherwise(
        F.array_compact(F.array(*violations))
    )
    return (
        _with_text_counts(docs)
        .join(limits, "group", "left")
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", F.size("failed_rules") == 0)
        .select("row.*", *RESULT_COLUMNS)
    )


def filter_documents(
    docs: DataFrame, thresholds: DataFrame | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the documents that pass :func:`assess_documents`, with all input columns unchanged."""
    nested_docs = nest_input_columns(
        docs, (), text=F.col("text"), lang=F.col("lang"), source=F.col("source")
    )
    return (
        assess_documents(nested_docs, thresholds, rules).filter("kept").select("row.*")
    )


def build_metric_sketches(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Sketch the documents that pass the base check: ``count`` per ``lang``, ``source``, ``rule`` and ``bucket``.

    The union of several sketch tables is a valid sketch of their combined documents.
    """
    buckets = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            _log_bucket(_rule_metric(rule)).alias("bucket"),
        )
        for rule in rules
    ]
    return (
        _with_text_counts(docs)
        .select("group.*", F.inline(F.when(~F.col("base_failed"), F.array(*buckets))))
        .groupBy("lang", "source", "rule", "bucket")
        .count()
    )


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Fit ``limits`` per ``lang`` and ``source``: a map from rule name to inclusive ``low`` and ``high`` bounds.

    The bounds extend the group's typical range by ``iqr_multiplier`` times its spread. Quartiles require
    ``min_documents``, and smaller tails require proportionally more. A group that is too small for a rule falls back
    to the merged sketches of its language, and then to those of the whole corpus, which has no minimum size.
    """
    low, high, tail, inv_cdf = (
        F.lit(-math.inf),
        F.lit(math.inf),
        F.lit(QUARTILE),
        NormalDist().inv_cdf,
    )
    for rule in rules:
        iqr = (F.col("upper") - F.col("lower")) * (
            inv_cdf(QUARTILE) / inv_cdf(rule.tail)
        )
        matches_rule = F.col("rule") == rule.name
        margin = iqr_multiplier * F.greatest(iqr, F.lit(rule.min_spread))
        tail = F.when(matches_rule, rule.tail).otherwise(tail)
        if rule.fails_low:
            low = F.when(matches_rule, F.col("lower") - margin).otherwise(low)
        if rule.fails_high:
            high = F.when(matches_rule, F.col("upper") + margin).otherwise(high)
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct(low.alias("low"), high.alias("high"))))
    )

    # Struct join keys are null-safe: null fields compare equal, so groups with nulls still match.
    keys = {
        "group": F.struct("lang", "source"),
        "language": F.struct("lang"),
        "corpus": F.lit("all"),
    }
    keyed_sketches = materialize(sketches).withColumns(keys)

    def fit_limits_by(key: str, min_count: int = min_documents) -> DataFrame:
        eligible_quantiles = sketch_quantiles(keyed_sketches, key, tail=tail).filter(
            F.col("documents") * tail >= min_count * QUARTILE
        )
        return eligible_quantiles.groupBy(key).agg(bounds_by_rule.alias(f"of_{key}"))

    resolved_bounds = [
        F.coalesce(*[F.col(f"of_{key}")[rule.name] for key in keys]) for rule in rules
    ]
    return (
        keyed_sketches.select("group", "language")
        .distinct()
        .join(fit_limits_by("group"), "group", "left")
        .join(fit_limits_by("language"), "language", "left")
        .withColumn(
            "of_corpus",
            fit_limits_by("corpus", min_count=0).select("of_corpus").scalar(),
        )
        .select(
            "group.*",
            F.map_from_arrays(
                F.lit([rule.name for rule in rules]), F.array(*resolved_bounds)
            ).alias("limits"),
        )
    )


def sketch_quantiles(
    sketches: DataFrame, *group_cols: str, tail: Column | float = QUARTILE
) -> DataFrame:
    """Merge sketches by ``group_cols`` and ``rule`` into a ``documents`` count and ``lower`` and ``upper`` quantiles.

    Each quantile excludes the fraction ``tail``. For small groups that fraction is increased, up to 0.25.
    """
    sketch_window = Window.partitionBy(*group_cols, "rule")
    total = F.sum("count").over(sketch_window)
    fraction_cols = {
        "rank": F.sum("count").over(sketch_window.orderBy("bucket")) / total,
        "tail": F.greatest(
            F.lit(tail), F.least(_MIN_TAIL_COUNT / total, F.lit(QUARTILE))
        ),
    }
    ranked = (
        sketches.groupBy(*group_cols, "rule", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumns(fraction_cols)
    )

    def quantile(rank: Column) -> Column:
        return F.pow(
            _BUCKET_GROWTH, F.min(F.when(F.col("rank") >= rank, F.col("bucket")))
        )

    bounds = quantile(F.col("tail")).alias("lower"), quantile(1 - F.col("tail")).alias(
        "upper"
    )
    return ranked.groupBy(*group_cols, "rule").agg(
        F.sum("count").alias("documents"), *bounds
    )


def _rule_metric(rule: Rule) -> Column:
    return F.expr(rule.measure).cast("double")


def _log_bucket(value: Column) -> Column:
    return F.round(F.log(_BUCKET_GROWTH, F.greatest(value, F.lit(_MIN_VALUE)))).cast(
        "int"
    )


def _with_text_counts(docs: DataFrame) -> DataFrame:
    counts = map_text_batches(
        _compute_text_counts,
        text_or_empty(),
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    group_key = F.struct(
        *[F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        nest_input_columns(docs, RESULT_COLUMNS, group=group_key, counts=counts)
        .select("row", "group", "counts.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def _compute_text_counts(batch: TextBatch) -> dict[str, np.ndarray]:
    n_words = batch.per_text(batch.word_starts)
    line_starts = batch.line_offsets[:-1]
    word_bytes = np.diff(
        sizes_to_offsets(batch.word_ends - batch.word_starts)[sizes_to_offsets(n_words)]
    )
    return {
        "n_words": n_words,
        "word_chars": word_bytes - batch.per_text(batch.continuation_bytes()),
        "n_symbols": batch.per_text(batch.find(SYMBOLS)),
        "n_dup_lines": batch.per_text(line_starts[batch.repeated_lines()]),
        "n_repeat_words": batch.per_text(
            batch.word_starts[batch.repeated_words(REPEAT_WINDOW)]
        ),
        "n_lines": batch.per_text(line_starts[batch.per_line(batch.word_starts) > 0]),
        "n_capitals": batch.per_text(
            np.flatnonzero((batch.data >= ord("A")) & (batch.data <= ord("Z")))
        ),
    }
