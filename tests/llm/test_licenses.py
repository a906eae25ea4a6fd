"""Test the license scan against brute-force matching of every template at every position."""

import random

import pytest

from tests.helpers import collect_by_key
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    documents,
    sample_texts,
)
from tickerframe.llm import licenses, queries
from tickerframe.llm.frames import lower_case_words, text_or_empty
from tickerframe.llm.license_templates import TEMPLATES, Template
from tickerframe.llm.licenses import scan_licenses, tokenize_template

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def test_report_counts_every_license_family_occurrence(spark, tmp_path):
    edge_cases = [
        "CC-BY cc_by CC cc\nBY",
        "mit licenses, éMIT License",
        "MIT License " * 500,
        "gnu general public",
        "cc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        *(template.text for template in TEMPLATES),
        *sample_texts(),
    ]
    report = collect_by_key(
        queries.license_report(
            spark, write_input_tables(tmp_path, documents=documents(spark, texts))
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        words, row = tokenize_template(text or ""), report[doc_id]
        matches = {
            start: label
            for phrase, label in FAMILIES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


@pytest.mark.parametrize("min_score", [0.2, 0.7, 1.0])
def test_indexed_scan_matches_brute_force(spark, min_score):
    # Generate license notices with some words replaced or leading words dropped.
    rng = random.Random(1)
    templates = [*TEMPLATES, Template("single", "copyleft")]
    tokenized = [tokenize_template(template.text) for template in templates]
    notices = [
        [word for words in rng.sample(tokenized, 3) for word in words][n % 3 :]
        for n in range(80)
    ]
    texts = [
        " ".join("other" if rng.random() < 0.15 else word for word in words)
        for words in notices
    ]
    docs = documents(spark, texts)
    words_df = docs.select(
        lower_case_words(text_or_empty(), licenses.WORD_PATTERN).alias("words")
    )
    idf = licenses.word_weights(
        words_df, sorted({word for words in tokenized for word in words})
    )
    for row in scan_licenses(docs, templates, min_score).collect():
        words, expected = row.text.split(), []
        for start in range(-30, len(words)):
            for template_id, (template, tokens) in enumerate(
                zip(templates, tokenized, strict=True)
            ):
                matched = [
                    word
                    for i, word in enumerate(tokens, start)
                    if 0 <= i < len(words) and words[i] == word
                ]
                score = sum(map(idf.get, matched)) / sum(map(idf.get, tokens))
                passage = f" {' '.join(words[max(start, 0) : start + len(tokens)])} "
                phrases = template.key_phrases or [template.text]
                if score >= min_score and all(
                    f" {' '.join(tokenize_template(p))} " in passage for p in phrases
                ):
                    expected.append((template_id, template.label, max(start, 0), score))
        assert [tuple(match) for match in row.matches] == expected


def test_tolerates_word_substitution_only_outside_key_phrases(spark):
    texts = [
        "Distributed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 1.0",
    ]
    rows = collect_by_key(scan_licenses(documents(spark, texts)), "doc_id")
    assert [(match.label, match.score < 1) for match in rows[0].matches] == [
        ("apache-2.0", True),
        ("apache", False),
    ]
    assert [match.label for match in rows[1].matches] == ["apache"]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = documents(spark, ["MIT License"])
    scanned = scan_licenses(
        corpus.with_clashing_columns(docs.union(docs), "N_Words", "votes")
    )
    corpus.assert_clashing_columns_preserved(scanned)
    assert [
        (row.n_words, len(row.matches), row.votes) for row in scanned.collect()
    ] == [(2, 1, "mine")] * 2
    assert scan_licenses(docs.limit(0)).collect() == []


def test_scan_plan_has_no_shuffle_or_python_udfs(spark):
    plan = corpus.physical_plan(queries.license_report(spark, corpus.sample_dir()))
    assert not any(
        node in plan for node in ("Exchange", "Python", "Arrow", "from_json")
    )
