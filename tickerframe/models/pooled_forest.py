"""Distributed training of a single random forest on the pooled samples of all tickers.

All trees grow level by level. Each task aggregates its samples into a partial histogram per tree, and Spark shuffles
each tree's histograms to the task that splits its nodes. Between levels a sample takes about 20 bytes, regardless of
the number of trees, because its bootstrap weight for each tree is derived from a hash of its key.

The model is a standard ``PipelineModel``: save it with ``model.save(path)`` and reload it for prediction with
``PipelineModel.load(path)``. Its size is bounded by the number and depth of the trees, not by the data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.arrow import call_numpy
from tickerframe.models.forest import DEFAULT_FOREST, ForestSettings
from tickerframe.numerics.binned_trees import (
    BinnedSamples,
    PartialTree,
    add_level,
    build_histogram,
    init_tree,
)
from tickerframe.numerics.trees import LEAF, single_tree, sum_predictions
from tickerframe.operators.samples import available_features, is_training_row
from tickerframe.parallelism import task_count_for_size
from tickerframe.session import materialize, new_work_dir
from tickerframe.sources.stored_table import store

# A task needs enough samples to amortize shuffling histograms for all nodes, but the samples must fit in memory.
_MIN_SAMPLES_PER_TASK = 25_000
_MAX_SAMPLES_PER_TASK = 4_000_000
# Sized so that a batch fits in the CPU cache while its samples are routed to a tree's nodes.
_SAMPLE_BATCH_SIZE = 32_000

_SPARSE_CELL_DTYPE = np.dtype([("place", np.uint32), ("sums", complex)])
_HISTOGRAM_SCHEMA = "tree bigint, cells binary"
_PARTIAL_TREE_SCHEMA = "feature array<bigint>, value array<double>, root_gain array<double>, is_counted array<boolean>"

# Bin edges are chosen from a log-scale histogram whose cells have this relative width, down to _MIN_VALUE.
# The number of cells is therefore bounded by the range of a double.
_CELL_WIDTH = 0.005
_MIN_VALUE = 1e-4
_GAP_EDGE_FRACTION = 0.25
# A bin missing from a tree's bootstrap sample may land on the wrong side of a gap. Only tiny datasets get smaller bins.
_MIN_ROWS_PER_BIN = 10
_MIN_BINS = 16


class PooledForestModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds ``predicted``, the mean of the trees' predictions."""

    forest = Param(
        Params._dummy(), "forest", "the features, trees, label_range and importances"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        forest = self.getOrDefault(self.forest)
        trees = [single_tree(*tree) for tree in forest["trees"]]
        label_range = forest["label_range"]

        def predict(*features: np.ndarray) -> tuple[np.ndarray]:
            x = np.array(features, float)
            # Clip because floating-point rounding can push the mean just outside the label range.
            return (
                np.clip(
                    sum(sum_predictions(tree, x) for tree in trees) / len(trees),
                    *label_range,
                ),
            )

        result = call_numpy(predict, *forest["features"], returns="predicted double")
        return df.withColumn("predicted", result.predicted)


def fit_pooled_forest(
    samples: DataFrame, settings: ForestSettings = DEFAULT_FOREST, max_bins: int = 64
) -> PipelineModel:
    """Train the forest on all training rows of ``samples``, with at most ``max_bins`` bins per feature.

    A plain quantile bin could span the gap between a low-priced and a high-priced ticker, making them
    indistinguishable. :func:`compute_bin_edges` therefore places some edges in such gaps.
    """
    spark = samples.sparkSession
    features = available_features(samples)
    train_samples = samples.filter(is_training_row())
    label_stats = [
        aggregate(F.col("next_close").cast("double"))
        for aggregate in (F.min, F.mean, F.max)
    ]
    n_samples, label_min, label_mean, label_max = train_samples.agg(
        F.count("*"), *label_stats
    ).first()
    edges = [
        np.array(bounds[1:-1])
        for bounds in compute_bin_edges(train_samples, features, max_bins)
    ]
    n_partitions = min(
        math.ceil(n_samples / _MIN_SAMPLES_PER_TASK),
        task_count_for_size(spark, n_samples, _MAX_SAMPLES_PER_TASK),
    )
    blocks = materialize(
        _build_binned_blocks(train_samples, features, edges).repartition(n_partitions)
    )
    trees = _grow_trees(
        blocks, label_mean, (len(features), max(map(len, edges)) + 1), settings
    )

    model = PooledForestModel()
    forest = {
        "features": features,
        "trees": [_bins_to_thresholds(tree, edges) for tree in trees],
        "label_range": [label_min, label_max],
        "importances": _compute_importances(trees, len(features)),
    }
    model.set(model.forest, forest)
    return PipelineModel([model])


def compute_bin_edges(
    df: DataFrame, features: list[str], max_bins: int
) -> list[list[float]]:
    """Compute edges for at most ``max_bins`` bins per feature: first in gaps that separate most rows, then quantiles."""
    cell = (
        F.floor(F.asinh(F.col("value") / _MIN_VALUE) / _CELL_WIDTH)
        .cast("double")
        .alias("cell")
    )
    histograms = (
        df.select(F.posexplode(F.array(*features)).alias("feature", "value"))
        .groupBy("feature", cell)
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    cells = np.array(sorted(histograms.collect()))
    return [
        _compute_feature_edges(*cells[cells[:, 0] == index, 1:].T, max_bins)
        for index in range(len(features))
    ]


def predict_pooled(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Predict the next close for each sample."""
    return model.transform(samples).select(
        "ticker",
        "target_date",
        "origin_date",
        "split_name",
        F.col("next_close").alias("actual"),
        "predicted",
    )


def get_pooled_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's importance as its share of the trees' reduction in squared error."""
    forest = model.stages[-1].getOrDefault("forest")
    return dict(zip(forest["features"], forest["importances"], strict=True))


def _build_binned_blocks(
    train_samples: DataFrame, features: list[str], edges: list[np.ndarray]
) -> DataFrame:
    """Pack each batch of samples into one binary row of bin indices, labels and hashed keys."""
    sample_dtype = _sample_dtype(len(features), max(map(len, edges)) + 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.empty(len(batch), sample_dtype)
            *values, block["labels"], block["keys"] = (
                column.to_numpy() for column in batch.columns
            )
            block["bins"] = np.transpose(
                [
                    np.searchsorted(*pair, "right")
                    for pair in zip(edges, values, strict=True)
                ]
            )
            yield pa.record_batch({"samples": [block.tobytes()]})

    keyed_samples = train_samples.select(
        *features, "next_close", F.hash("ticker", "origin_date").alias("key")
    )
    return keyed_samples.mapInArrow(pack_batches, "samples binary")


def _sample_dtype(n_features: int, n_bins: int) -> np.dtype:
    return np.dtype(
        [
            ("bins", np.min_scalar_type(n_bins), (n_features,)),
            ("labels", float),
            ("keys", np.uint32),
        ]
    )


def _grow_trees(
    blocks: DataFrame,
    label_mean: float,
    shape: tuple[int, int],
    settings: ForestSettings,
) -> list[PartialTree]:
    """Grow the forest level by level, collecting only the trees to the driver. ``shape`` is (n_features, n_bins)."""
    sc = blocks.sparkSession.sparkContext
    work_dir = new_work_dir(blocks.sparkSession, "pooled-levels")
    multipliers = np.random.default_rng(settings.seed % 2**64).integers(
        2**32, size=settings.n_trees, dtype=np.uint32
    )
    trees = [init_tree(label_mean)] * settings.n_trees
    level = None
    for depth in range(settings.max_depth):
        broadcast_trees = sc.broadcast(list(map(tuple, trees)))
        is_last = depth == settings.max_depth - 1
        histograms = _compute_partial_histograms(
            blocks, broadcast_trees, multipliers | 1, shape
        )
        if level is not None:
            histograms = histograms.unionByName(level.select(histograms.columns))
        level = _grow_next_level(
            histograms.repartition(sc.defaultParallelism, "tree"),
            broadcast_trees,
            shape,
            is_last,
        )
        if not is_last:
            level = store(level, f"{work_dir}/{depth}")
        for row in level.drop("cells").collect():
            trees[row.tree] = PartialTree(
                *[np.array(row[name]) for name in PartialTree._fields]
            )
        if not any(len(tree.is_counted) for tree in trees):
            break
    return trees


def _compute_partial_histograms(
    blocks: DataFrame,
    broadcast_trees: Broadcast,
    multipliers: np.ndarray,
    shape: tuple[int, int],
) -> DataFrame:
    """Compute the non-empty histogram ``cells`` per partition for each ``tree`` that is still growing."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        samples = []
        for batch in batches:
            packed = np.frombuffer(
                b"".join(batch["samples"].to_pylist()), _sample_dtype(*shape)
            )
            for start in range(0, len(packed), _SAMPLE_BATCH_SIZE):
                chunk = packed[start : start + _SAMPLE_BATCH_SIZE]
                samples.append(
                    BinnedSamples(
                        *[chunk[name].T.copy() for name in BinnedSamples._fields]
                    )
                )
        for tree_id, tree in enumerate(map(PartialTree._make, broadcast_trees.value)):
            if samples and len(tree.is_counted):
                cells = build_histogram(tree, multipliers[tree_id], samples, shape[1])
                yield pa.record_batch(
                    {"tree": [tree_id], "cells": [_serialize_sparse_cells(cells)]}
                )

    return blocks.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)


def _grow_next_level(
    histograms: DataFrame,
    broadcast_trees: Broadcast,
    shape: tuple[int, int],
    is_last: bool,
) -> DataFrame:
    """Add one level to each ``tree``. Unless ``is_last``, also return the histogram ``cells`` its new nodes inherit."""

    def grow_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = None
        for batch in batches:
            if cells is None:
                tree_id = batch["tree"][0].as_py()
                tree = PartialTree(*broadcast_trees.value[tree_id])
                cells = np.zeros((shape[0], len(tree.is_counted), shape[1]), complex)
            for serialized_cells in batch["cells"]:
                sparse_cells = np.frombuffer(
                    serialized_cells.as_py(), _SPARSE_CELL_DTYPE
                )
                cells.ravel()[sparse_cells["place"]] += sparse_cells["sums"]
        tree, inherited_cells = add_level(tree, cells)
        tree_fields = {name: [values] for name, values in tree._asdict().items()}
        yield pa.record_batch(
            {
                "tree": [tree_id],
                "cells": [b"" if is_last else _serialize_sparse_cells(inherited_cells)],
                **tree_fields,
            }
        )

    return histograms.groupBy("tree").applyInArrow(
        grow_tree, f"{_HISTOGRAM_SCHEMA}, {_PARTIAL_TREE_SCHEMA}"
    )


def _serialize_sparse_cells(cells: np.ndarray) -> bytes:
    indices = np.flatnonzero(cells.real > 0)
    sparse_cells = np.empty(len(indices), _SPARSE_CELL_DTYPE)
    sparse_cells["place"], sparse_cells["sums"] = indices, cells.take(indices)
    return sparse_cells.tobytes()


def _bins_to_thresholds(tree: PartialTree, edges: list[np.ndarray]) -> list[list]:
    """Return a tree's features and values, replacing each split's bin index with the largest value that goes left."""
    node_values = tree.value.copy()
    for feature, bounds in enumerate(edges):
        is_split = tree.feature == feature
        node_values[is_split] = np.nextafter(
            bounds[node_values[is_split].astype(int)], -np.inf
        )
    return [tree.feature.tolist(), node_values.tolist()]


def _compute_importances(trees: list[PartialTree], n_features: int) -> list[float]:
    tree_importances = []
    for feature, _, root_gain, _ in trees:
        if (is_split := feature != LEAF).any():
            gains = np.bincount(
                feature[is_split],
                (root_gain[is_split] / root_gain.max()) ** 2,
                n_features,
            )
            tree_importances.append(gains / gains.sum())
    return np.mean(tree_importances or np.zeros((1, n_features)), axis=0).tolist()


def _compute_feature_edges(
    cells: np.ndarray,
    counts: np.ndarray,
    cell_mins: np.ndarray,
    cell_maxes: np.ndarray,
    max_bins: int,
) -> list[float]:
    n_rows = counts.sum()
    cumulative_counts = np.cumsum(counts)[:-1]
    gap_weight = (np.diff(cells) - 1) * np.minimum(
        cumulative_counts, n_rows - cumulative_counts
    )
    gap_cells = np.argsort(-gap_weight)[
        : min(int(_GAP_EDGE_FRACTION * max_bins), np.count_nonzero(gap_weight))
    ]
    quantile_cells = np.searchsorted(
        cumulative_counts, np.linspace(0, n_rows, max_bins - len(gap_cells) + 1)[1:-1]
    )
    min_rows = min(_MIN_ROWS_PER_BIN, n_rows / _MIN_BINS)
    boundary_cells = []
    for cell in [*gap_cells, *quantile_cells[quantile_cells < len(cumulative_counts)]]:
        if all(
            abs(cumulative_counts[cell] - cumulative_counts[other]) >= min_rows
            for other in boundary_cells
        ):
            boundary_cells.append(cell)
    edges = {
        float(cell_maxes[cell] / 2 + cell_mins[cell + 1] / 2) for cell in boundary_cells
    } or {0.0}
    return sorted({-math.inf, *edges, math.inf})
