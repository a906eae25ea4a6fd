"""Score document quality with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each non-blank line is labelled good or bad. Its emission score combines its hashed words, its shape features and
the shape features of the adjacent lines, and transition weights model the dependency between adjacent labels.
Forward-backward computes each line's marginal probability of being good, and the document score is the mean of
these probabilities, weighted by line length.

The model has a fixed size and is fitted on a bounded sample. Scoring is a single pass with no shuffle.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.arrow import to_list_array
from tickerframe.llm.batches import (
    TextBatch,
    map_text_batches,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    is_duplicate_in_group,
)
from tickerframe.llm.frames import nest_input_columns, text_or_empty
from tickerframe.session import materialize

# One feature per class: the fraction of a line's characters in that class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=_~^{}[]\\",
)
_SENTENCE_ENDS = list(b".!?\"')")
_FEATURES = len(_CHARACTER_CLASSES) + 8
_REPEAT_WINDOW = 5
_SHORT_WORD_BYTES = 3
# Features are clipped to this many standard deviations from the mean.
_FEATURE_RANGE = 6.0
_WORD_BUCKETS = 2**14
# Multiplier that puts a line's mean word weight on the same scale as the standardised features.
_WORD_GAIN = 8.0
_TRAINING_RUN_LINES = 4
_TRAINING_CHAIN_LINES = 16


class LineModel(NamedTuple):
    """A fitted CRF. ``weights`` has one column each for the previous, current and next line.

    ``transitions[a, b]`` is the weight of the transition from label ``a`` to label ``b``, where 1 is good.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    word_weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def evidence(self, lines: "_Lines") -> np.ndarray:
        """Compute each line's emission score (log-odds of good) from its words, features and neighbours' features."""
        as_previous, current, as_next = (
            _standardise(lines.features, self.mean, self.scale) @ self.weights
        ).T
        current += (
            _WORD_GAIN
            * np.bincount(
                segment_ids(lines.n_words), self.word_weights[lines.words], len(current)
            )
            / lines.n_words
        )
        has_previous = segment_positions(lines.per_text) > 0
        return (
            self.bias
            + current
            + np.roll(as_previous, 1) * has_previous
            + np.roll(as_next * has_previous, -1)
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    l2_penalty: float = 1e-4,
    n_steps: int = 120,
) -> LineModel:
    """Fit the CRF to ``labels`` (``doc_id`` and ``quality``, 0 or 1). Features are derived from the text only.

    Training uses the first ``max_documents`` labelled documents, ordered by id hash. The ``max_lines`` budget is
    split equally among them, with at least one whole line each, so long documents cannot dominate the fit. Documents
    over their quota contribute evenly spaced runs of lines. Lines inherit their document's label. Training chains are
    built from shuffled short runs of lines, so that the model also sees label transitions within a chain.

    Null labels and labels with no matching document are ignored. Duplicate labels resolve to the minimum, and
    documents are deduplicated by id. With no labelled lines, the model predicts 0.5.
    """
    sample = (
        labels.filter(F.col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = materialize(sample)
    extract_features = partial(
        _training_rows, quota=max(max_lines // max(sample.count(), 1), 1)
    )
    schema = "features array<float>, n_words array<int>, words array<short>"
    features_col = map_text_batches(extract_features, F.col("text"), schema)
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy("text_hash")
    training_table = (
        labelled_docs.select(
            "doc_id",
            "quality",
            F.xxhash64("text").alias("text_hash"),
            features_col.alias("measured"),
        )
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select("doc_id", "quality", "measured.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, n_words, words = (
        training_table[name].combine_chunks().flatten().to_numpy()
        for name in training_table.column_names[2:]
    )
    if not len(n_words):
        weights = np.zeros((_FEATURES, 3))
        transitions = np.zeros((2, 2))
        return LineModel(
            np.zeros(_FEATURES),
            np.ones(_FEATURES),
            weights,
            np.zeros(_WORD_BUCKETS),
            0.0,
            transitions,
        )
    line_labels = np.repeat(
        training_table["quality"].to_numpy(),
        training_table["n_words"].combine_chunks().value_lengths().to_numpy(),
    )
    run_ids = np.arange(len(n_words)) // _TRAINING_RUN_LINES
    shuffled_order = np.argsort(
        np.random.default_rng(0).permutation(len(run_ids))[run_ids], kind="stable"
    )
    features = features.reshape(-1, _FEATURES)[shuffled_order].astype(float)
    word_lines = np.argsort(shuffled_order)[segment_ids(n_words)]
    return _maximise_likelihood(
        TrainingChains(features, words, word_lines, line_labels[shuffled_order]),
        l2_penalty,
        n_steps,
    )


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and their length-weighted mean ``score``.

    Blank lines get a null probability and are excluded from scoring. Null, empty or blank texts score 0. Texts are
    never truncated, identical texts get the same score, and empty input returns an empty DataFrame. Existing
    ``score`` and ``line_scores`` columns are overwritten; all other columns are preserved regardless of name.
    """

    def score_batch(batch: TextBatch) -> dict:
        lines = _extract_line_features(batch)
        p_good, _ = forward_backward(
            model.evidence(lines), model.transitions, lines.per_text
        )
        text_ids = segment_ids(lines.per_text)
        n_texts = len(lines.per_text)
        doc_scores = np.bincount(
            text_ids, p_good * lines.lengths, n_texts
        ) / np.maximum(np.bincount(text_ids, lines.lengths, n_texts), 1)
        line_scores = np.full(len(lines.has_word), np.nan)
        line_scores[lines.has_word] = p_good
        return {
            "score": doc_scores,
            "line_scores": to_list_array(
                line_scores, batch.per_text(batch.line_offsets[:-1])
            ),
        }

    scores = map_text_batches(
        score_batch, text_or_empty(), "score double, line_scores array<double>"
    )
    return nest_input_columns(docs, ("score", "line_scores"), scores=scores).select(
        "row.*", "scores.*"
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chain_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(line is good) and P(line and previous line are good) for concatenated chains.

    With binary labels, each message is a single log-odds value. Each step processes one position across all chains.
    """
    positions = segment_positions(chain_sizes)
    lines_by_position = np.split(
        np.argsort(positions, kind="stable"),
        sizes_to_offsets(np.bincount(positions))[1:-1],
    )[1:]

    def compute_message(log_odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.logaddexp(weights[0, 1], log_odds + weights[1, 1]) - np.logaddexp(
            weights[0, 0], log_odds + weights[1, 0]
        )

    forward = emissions.copy()
    backward = np.zeros(len(emissions))
    for lines in lines_by_position:
        forward[lines] += compute_message(forward[lines - 1], transitions)
    for lines in reversed(lines_by_position):
        backward[lines - 1] = compute_message(
            emissions[lines] + backward[lines], transitions.T
        )
    p_good = _sigmoid(forward + backward)
    p_previous_good_given_good = _sigmoid(
        np.roll(forward, 1) + transitions[1, 1] - transitions[0, 1]
    )
    return p_good, p_good * p_previous_good_given_good * (positions > 0)


class _Lines(NamedTuple):
    """Features of non-blank lines. ``has_word`` is their mask over all lines, and ``words`` holds hash buckets."""

    has_word: np.ndarray
    per_text: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    n_words: np.ndarray
    words: np.ndarray


def _extract_line_features(batch: TextBatch) -> _Lines:
    starts, ends = batch.word_starts, batch.word_ends
    words_per_line = batch.per_line(starts)
    has_word = words_per_line > 0
    n_words = words_per_line[has_word]
    lengths = (
        np.diff(batch.line_offsets) - 1 - batch.per_line(batch.continuation_bytes())
    )[has_word]

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return batch.per_line(starts[mask])[has_word] / n_words

    features = [
        *(
            batch.per_line(batch.find(char_class.encode()))[has_word] / lengths
            for char_class in _CHARACTER_CLASSES
        ),
        np.log(n_words),
        np.log(lengths / n_words),
        word_fraction(ends - starts <= _SHORT_WORD_BYTES),
        word_fraction(
            (batch.data[starts] >= ord("a")) & (batch.data[starts] <= ord("z"))
        ),
        word_fraction(
            is_duplicate_in_group(segment_ids(words_per_line), batch.word_ids)
        ),
        word_fraction(batch.repeated_words(_REPEAT_WINDOW)),
        batch.repeated_lines()[has_word],
        np.isin(batch.data[ends[np.cumsum(n_words) - 1] - 1], _SENTENCE_ENDS),
    ]
    lines_per_text = batch.per_text(batch.line_offsets[:-1][has_word])
    return _Lines(
        has_word,
        lines_per_text,
        lengths,
        np.column_stack(features),
        n_words,
        batch.word_buckets(_WORD_BUCKETS),
    )


def _training_rows(batch: TextBatch, quota: int) -> dict:
    """Sample up to ``quota`` lines per text and return their flattened features, word counts and word buckets."""
    lines = _extract_line_features(batch)
    sample_sizes = np.minimum(lines.per_text, quota)
    text_ids = segment_ids(sample_sizes)
    positions = segment_positions(sample_sizes)
    n_skipped = (
        (lines.per_text - sample_sizes)[text_ids]
        * (positions // _TRAINING_RUN_LINES)
        // max((quota - 1) // _TRAINING_RUN_LINES, 1)
    )
    is_sampled = np.zeros(len(lines.n_words), bool)
    is_sampled[sizes_to_offsets(lines.per_text)[text_ids] + positions + n_skipped] = (
        True
    )
    n_words = lines.n_words[is_sampled]
    words = lines.words[np.repeat(is_sampled, lines.n_words)]
    return {
        "features": to_list_array(
            np.float32(lines.features[is_sampled]).ravel(), sample_sizes * _FEATURES
        ),
        "n_words": to_list_array(np.int32(n_words), sample_sizes),
        "words": to_list_array(
            np.int16(words),
            np.diff(sizes_to_offsets(n_words)[sizes_to_offsets(sample_sizes)]),
        ),
    }


def _standardise(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - mean) / scale, -_FEATURE_RANGE, _FEATURE_RANGE)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class TrainingChains:
    """Labelled lines split into training chains. ``word_lines`` holds the line index of each entry in ``words``.

    Parameters are packed into one vector: the four transition weights, word weights, feature weights and bias.
    """

    def __init__(
        self,
        features: np.ndarray,
        words: np.ndarray,
        word_lines: np.ndarray,
        labels: np.ndarray,
    ):
        self.sizes = np.bincount(np.arange(len(labels)) // _TRAINING_CHAIN_LINES)
        self.follows = has_previous = segment_positions(self.sizes) > 0
        self.mean = features.mean(axis=0)
        self.scale = np.maximum(features.std(axis=0), 0.01)
        current = _standardise(features, self.mean, self.scale)
        previous = np.roll(current, 1, axis=0) * has_previous[:, None]
        following = np.roll(current * has_previous[:, None], -1, axis=0)
        self.design = np.column_stack(
            [previous, current, following, np.ones(len(current))]
        )
        self.words = words.astype(np.intp)
        self.word_lines = word_lines
        self.gain = _WORD_GAIN / np.bincount(word_lines)
        self.observed = self._counts(labels, labels * np.roll(labels, 1) * has_previous)

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean conditional log-likelihood per line: observed minus expected counts."""
        model = self.model(parameters)
        word_scores = self.gain * np.bincount(
            self.word_lines, model.word_weights[self.words]
        )
        emissions = self.design @ parameters[4 + _WORD_BUCKETS :] + word_scores
        return self.observed - self._counts(
            *forward_backward(emissions, model.transitions, self.sizes)
        )

    def model(self, parameters: np.ndarray) -> LineModel:
        """Unpack the parameter vector into a :class:`LineModel`."""
        transitions, word_weights, weights, (bias,) = np.split(
            parameters, [4, 4 + _WORD_BUCKETS, -1]
        )
        weights = weights.reshape(3, _FEATURES).T
        return LineModel(
            self.mean,
            self.scale,
            weights,
            word_weights,
            float(bias),
            transitions.reshape(2, 2),
        )

    def _counts(self, p_good: np.ndarray, p_both_good: np.ndarray) -> np.ndarray:
        n_from_good = np.roll(p_good, 1)[self.follows].sum()
        n_to_good = p_good[self.follows].sum()
        n_both_good = p_both_good.sum()
        transition_counts = [
            self.follows.sum() - n_from_good - n_to_good + n_both_good,
            n_to_good - n_both_good,
            n_from_good - n_both_good,
            n_both_good,
        ]
        word_counts = np.bincount(
            self.words, (self.gain * p_good)[self.word_lines], _WORD_BUCKETS
        )
        return np.concatenate(
            [transition_counts, word_counts, p_good @ self.design]
        ) / len(p_good)


def _maximise_likelihood(
    chains: TrainingChains, l2_penalty: float, n_steps: int
) -> LineModel:
    """Maximise the L2-regularised conditional log-likelihood with Adam."""
    parameters, first_moment, second_moment = np.zeros((3, len(chains.observed)))
    for step in range(1, n_steps + 1):
        gradient = chains.gradient(parameters) - l2_penalty * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters = parameters + 0.2 * (1 - step / (n_steps + 1)) * first_moment / (
            np.sqrt(second_moment) + 1e-6
        )
    return chains.model(parameters)
