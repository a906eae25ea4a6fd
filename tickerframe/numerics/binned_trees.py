"""Regression trees on binned features, grown from histograms that can be summed across tasks.

A histogram has one entry per feature, open node and bin. Each entry is a complex number, with the bootstrap count as
the real part and the weighted label sum as the imaginary part, so one addition updates both. Histogram subtraction
saves work: only the smaller sibling's histogram is built, and the other is derived by subtracting it from the parent's.
"""

import math
from typing import NamedTuple

import numpy as np

from tickerframe.numerics.trees import LEAF, at, leaf_finder, single_tree

# A node is not split if its child means are equal within this relative tolerance.
_PURITY_TOLERANCE = 1e-11
# Gains within this relative tolerance are tied, so the chosen split does not depend on histogram summation order.
_TIE_TOLERANCE = 1e-9
# Subtracting a sibling whose labels are this many times larger would leave too much rounding error.
_DOMINANCE_RATIO = 1e4

# Bootstrap counts per sample: quantiles of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_MIN_IN_BAG_HASH = int(np.count_nonzero(_POISSON_LOOKUP == 0)) << 16


class BinnedSamples(NamedTuple):
    """A batch of binned samples. ``bins`` has one row per feature, and ``keys`` holds a 32-bit hash per sample."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray


class PartialTree(NamedTuple):
    """A tree in the :mod:`~tickerframe.numerics.trees` layout, with bins as thresholds and its last nodes still open.

    ``root_gain`` is the square root of each node's reduction in squared error. ``is_counted`` marks the open nodes
    whose histograms are built from the samples rather than derived by subtraction.
    """

    feature: np.ndarray
    value: np.ndarray
    root_gain: np.ndarray
    is_counted: np.ndarray


def init_tree(mean_label: float) -> PartialTree:
    """Create a tree with one open node, which predicts ``mean_label`` if its bootstrap sample is empty."""
    return PartialTree(
        np.array([LEAF]), np.array([mean_label]), np.zeros(1), np.ones(1, bool)
    )


def compute_bootstrap_counts(keys: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Return each sample's bootstrap count for the tree with the given odd hash ``multiplier``."""
    return at(_POISSON_LOOKUP, keys * multiplier >> 16)


def build_histogram(
    tree: PartialTree, multiplier: np.uint32, batches: list[BinnedSamples], n_bins: int
) -> np.ndarray:
    """Build the histogram of a tree's in-bag samples, leaving zeros for open nodes where ``is_counted`` is false."""
    n_open = len(tree.is_counted)
    find_leaves = leaf_finder(single_tree(tree.feature, tree.value))
    node_offsets = np.full(len(tree.feature), -1)
    node_offsets[-n_open:] = np.where(tree.is_counted, n_bins * np.arange(n_open), -1)
    hist = np.zeros((len(batches[0].bins), n_open * n_bins), complex)
    for bins, labels, keys in batches:
        (in_bag,) = (keys * multiplier >= _MIN_IN_BAG_HASH).nonzero()
        (offsets,) = at(node_offsets, find_leaves(bins, in_bag))
        (counted,) = (offsets >= 0).nonzero()
        in_bag = at(in_bag, counted)
        offsets = at(offsets, counted)
        updates = np.empty(len(counted), complex)
        updates.real = compute_bootstrap_counts(at(keys, in_bag), multiplier)
        updates.imag = updates.real * at(labels, in_bag)
        for feature_hist, feature_bins in zip(hist, bins, strict=True):
            np.add.at(feature_hist, offsets + at(feature_bins, in_bag), updates)
    return hist.reshape(-1, n_open, n_bins)


def add_level(tree: PartialTree, hist: np.ndarray) -> tuple[PartialTree, np.ndarray]:
    """Split the open nodes, and return the updated tree and the parent histograms needed for the next subtraction.

    ``hist`` is the sum of the histograms built for this level and the parent histograms from the previous one.
    Ties between splits go to the first feature, then the lowest bin.
    """
    (derived_nodes,), hist = (~tree.is_counted).nonzero(), hist.copy()
    hist[:, derived_nodes] -= hist[:, derived_nodes ^ 1]
    hist[hist.real == 0] = 0
    left = hist.cumsum(axis=2)[..., :-1]
    right = hist[..., ::-1].cumsum(axis=2)[..., -2::-1]
    with np.errstate(all="ignore"):
        scores = np.abs(left.imag / left.real - right.imag / right.real) / np.sqrt(
            1 / left.real + 1 / right.real
        )
    scores = (
        np.where(np.isfinite(scores), scores, 0)
        .swapaxes(0, 1)
        .reshape(hist.shape[1], -1)
    )
    best_score = scores.max(axis=1)
    nodes = np.arange(len(scores))
    best_feature, best_bin = np.divmod(
        (scores >= best_score[:, None] * (1 - _TIE_TOLERANCE)).argmax(axis=1),
        left.shape[2],
    )
    children = np.column_stack(
        [left[best_feature, nodes, best_bin], right[best_feature, nodes, best_bin]]
    )
    means = children.imag / np.maximum(children.real, 1)
    split = nodes[
        (best_score > 0)
        & (np.ptp(means, axis=1) > _PURITY_TOLERANCE * np.abs(means).max(axis=1))
    ]

    means = means[split]
    is_smaller = children.real[split].argmin(axis=1)[:, None] == [0, 1]
    is_counted = (
        is_smaller | (np.abs(means[:, ::-1]) > _DOMINANCE_RATIO * np.abs(means))
    ).ravel()
    feature = np.append(tree.feature, np.full(means.size, LEAF))
    value = np.append(tree.value, means)
    root_gain = np.append(tree.root_gain, np.zeros(means.size))
    node_ids = len(tree.feature) - len(nodes) + split
    feature[node_ids], value[node_ids], root_gain[node_ids] = (
        best_feature[split],
        best_bin[split],
        best_score[split],
    )
    parent_hist = hist.take(np.repeat(split, 2), axis=1)
    parent_hist[:, is_counted] = 0
    return PartialTree(feature, value, root_gain, is_counted), parent_hist
