"""Tests for the line-level CRF, checked against brute-force enumeration of label sequences and on held-out data."""

import math
import string
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, make_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    documents,
    prose,
    sample_dir,
    sample_rows,
)
from tickerframe.llm import queries
from tickerframe.llm.frames import read_corpus_table
from tickerframe.llm.quality_crf import (
    TrainingChains,
    fit_line_model,
    forward_backward,
    score_documents,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int = 30) -> str:
    """Generate deliberately corrupted text."""
    return prose(seed, words).upper().replace(" ", "!!$ ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        "\n".join(
            (prose if n % 2 else junk)(10 * n + line, 10 + n) for line in range(3)
        )
        for n in range(80)
    ]
    return fit_line_model(
        documents(spark, texts),
        make_df(spark, [(n, n % 2) for n in range(80)], LABEL_SCHEMA),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 0, 1, 6, 2])
    emissions = 2 * rng.normal(size=sizes.sum())
    transitions = rng.normal(size=(2, 2))
    marginals, pair_marginals = [], []
    for chain in filter(len, np.split(emissions, np.cumsum(sizes))):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [
                row @ chain + sum(transitions[pair] for pair in pairwise(row))
                for row in labellings
            ]
        )
        marginals += list(weights @ labellings / weights.sum())
        pair_marginals += [
            0,
            *(weights @ (labellings[:, 1:] * labellings[:, :-1]) / weights.sum()),
        ]
    assert np.allclose(
        forward_backward(emissions, transitions, sizes), [marginals, pair_marginals]
    )


def labelling_weight(labelling, emissions, transitions) -> float:
    return math.exp(
        np.dot(labelling, emissions)
        + sum(transitions[pair] for pair in pairwise(labelling))
    )


def reference_emissions(model, features, buckets) -> list[float]:
    """Return the log-odds of each line in one chain, given its features and word hash buckets."""
    padded = np.pad(
        np.clip((np.array(features) - model.mean) / model.scale, -6, 6),
        ((1, 1), (0, 0)),
    )
    return [
        model.bias
        + np.sum(padded[n : n + 3].T * model.weights)
        + 8 * np.mean(model.word_weights[line_buckets])
        for n, line_buckets in enumerate(buckets)
    ]


def test_gradient_matches_finite_differences_of_log_likelihood():
    rng = np.random.default_rng(0)
    labels = np.array([1, 1, 0, 1, 0, 0])
    word_lines = np.arange(20) % 6
    features = rng.normal(size=(6, 13))
    words = rng.integers(0, 8, 20)
    chains = TrainingChains(features, words, word_lines, labels)

    def log_likelihood(parameters) -> float:
        model = chains.model(parameters)
        potentials = (
            reference_emissions(
                model, features, [words[word_lines == n] for n in range(6)]
            ),
            model.transitions,
        )
        normalizer = sum(
            labelling_weight(row, *potentials) for row in product((0, 1), repeat=6)
        )
        return math.log(labelling_weight(labels, *potentials) / normalizer) / 6

    params = rng.normal(size=len(chains.observed)) / 5
    for index in [*range(14), *range(-40, 0)]:
        delta = 1e-6 * (np.arange(len(params)) == index % len(params))
        numerical_gradient = (
            log_likelihood(params + delta) - log_likelihood(params - delta)
        ) / 2e-6
        assert chains.gradient(params)[index] == pytest.approx(
            numerical_gradient, abs=1e-7
        )


def reference_score(model, text: str) -> float:
    lines = [line for line in text.split("\n") if line.split()]
    ngrams = [tuple(text.split()[n : n + 5]) for n in range(len(text.split()) - 4)]
    repeated = {
        n + step
        for n, ngram in enumerate(ngrams)
        if Counter(ngrams)[ngram] > 1
        for step in range(5)
    }
    features, buckets, offset = [], [], 0
    for n, line in enumerate(lines):
        words, char_classes = line.split(), (
            string.ascii_uppercase,
            string.digits,
            ".,;:",
            "!?",
            "#*$%&|<>=_~^{}[]\\",
        )
        word_flags = [len(word.encode()) <= 3 for word in words], [
            word[0] in string.ascii_lowercase for word in words
        ]
        repeat_flags = [word in words[:k] for k, word in enumerate(words)], [
            offset + k in repeated for k in range(len(words))
        ]
        word_stats = [
            math.log(len(words)),
            math.log(len(line) / len(words)),
            *map(np.mean, (*word_flags, *repeat_flags)),
        ]
        char_ratios = [
            np.mean([char in char_class for char in line])
            for char_class in char_classes
        ]
        features.append(
            [*char_ratios, *word_stats, line in lines[:n], words[-1][-1] in ".!?\"')"]
        )
        buckets.append(
            [
                zlib.crc32(word.strip(string.punctuation).encode().lower()) % 2**14
                for word in words
            ]
        )
        offset += len(words)
    labellings = np.array(list(product((0, 1), repeat=len(lines))))
    emissions = reference_emissions(model, features, buckets)
    marginals = np.average(
        labellings,
        axis=0,
        weights=[
            labelling_weight(row, emissions, model.transitions) for row in labellings
        ],
    )
    return np.average(marginals, weights=list(map(len, lines)))


def test_scores_match_reference_implementation(spark, model):
    rng = np.random.default_rng(0)
    lines = [prose(1, 9), prose(2, 4), junk(3, 7), "été 2024 (a) a a", "", " x_y= "]
    texts = ["\n".join([lines[n % 4], *rng.choice(lines, n % 6)]) for n in range(40)]
    # Use small weights so probabilities don't saturate near 0 or 1 and mask an incorrect feature.
    weak_model = model._replace(weights=rng.normal(size=model.weights.shape) / 20)
    scores = [
        row.score
        for row in score_documents(documents(spark, texts), weak_model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [reference_score(weak_model, text) for text in texts]
    )


def test_long_labelled_document_does_not_dominate_training(spark):
    texts = [(prose if n % 2 else junk)(n, 30) for n in range(300)] + [
        "\n".join(junk(n, 30) for n in range(20_000))
    ]
    labels = [(n, n % 2) for n in range(200)] + [(0, 1), (300, 1), (300, 1)]
    docs = documents(spark, texts)
    fitted_model = fit_line_model(
        docs, make_df(spark, labels, LABEL_SCHEMA), max_lines=2000
    )
    held_out = score_documents(
        docs.filter("doc_id BETWEEN 200 AND 299"), fitted_model
    ).collect()
    assert all(round(row.score) == row.doc_id % 2 for row in held_out)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [prose(1), prose(2), "", junk(3), junk(4), prose(5)]
    row = score_documents(documents(spark, ["\n".join(lines)]), model).first()
    assert [score and round(score) for score in row.line_scores] == [
        1,
        1,
        None,
        0,
        0,
        1,
    ]
    weighted_sum = sum(
        len(line) * (score or 0)
        for line, score in zip(lines, row.line_scores, strict=True)
    )
    assert row.score == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_word_features_alone_can_predict_quality(spark):
    # Synthetic spam with the same surface features as the clean texts.
    texts = [
        prose(n, 30).replace(" ", " garden " if n % 2 else " casino ", 4)
        for n in range(300)
    ]
    docs = documents(spark, texts)
    labels = make_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    held_out = score_documents(
        docs.filter("doc_id >= 200"), fit_line_model(docs, labels)
    ).collect()
    assert sum(round(row.score) == row.doc_id % 2 for row in held_out) >= 95


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scores = collect_by_key(
        queries.quality_scores(spark, sample_dir("sf0.01")), "doc_id"
    )
    assert len(scores) == len(sample_rows("documents", "sf0.01"))
    for doc_id, row in scores.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and row.predicted == (row.score >= 0.3)
    held_out = [
        label
        for label in sample_rows("labels", "sf0.01")
        if scores[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predicted = [
            scores[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0

    is_held_out = F.col("doc_id").isin([label["doc_id"] for label in held_out])
    docs, labels = (
        read_corpus_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    input_dir = write_input_tables(
        tmp_path, documents=docs.drop("lang", "source"), labels=flipped_labels
    )
    assert collect_by_key(queries.quality_scores(spark, input_dir), "doc_id") == scores


def test_handles_edge_case_texts_duplicates_extra_columns_and_empty_input(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "A line.\n" * 20_000])
    scored = score_documents(
        corpus.with_clashing_columns(docs.union(docs), "score"), model
    )
    corpus.assert_clashing_columns_preserved(scored)
    scores = [
        score
        for _, score in sorted(
            {(row.doc_id, round(row.score, 12)) for row in scored.collect()}
        )
    ]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 1
        and scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
    )
    assert score_documents(documents(spark, [None]), model).first().score == 0
    assert score_documents(docs.limit(0), model).collect() == []


def test_model_is_neutral_without_usable_labels(spark):
    docs = documents(spark, [prose(0)])
    neutral_model = fit_line_model(
        docs, make_df(spark, [(0, None), (None, 1), (5, 0)], LABEL_SCHEMA)
    )
    assert score_documents(docs, neutral_model).first().score == 0.5
    assert fit_line_model(docs.limit(0), make_df(spark, [], LABEL_SCHEMA)).bias == 0
