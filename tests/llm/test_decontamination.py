"""Test benchmark decontamination against a brute-force n-gram search. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    physical_plan,
    prose,
    sample_dir,
    sample_rows,
    with_clashing_columns,
)
from tickerframe.llm.corpus_index import CorpusIndex
from tickerframe.llm.decontamination import (
    SearchSizes,
    drop_flagged_documents,
    find_contamination,
    measure_item_leakage,
    longest_matches,
    remove_contaminated,
)
from tickerframe.llm.queries import benchmark_contamination
from tickerframe.llm.suffix_array import sort_suffixes

ALL_SIZES = [
    SearchSizes(),
    SearchSizes(shard_bytes=300),
    SearchSizes(shard_bytes=20_000, block_bytes=400),
]


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def build_ngram_index(items, width):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - width, 0) + bool(words)):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                str(item_id)
            )
    return ngram_index


def reference_hits(text, ngram_index):
    """Return the word count, the matched word positions and the sorted IDs of the matching benchmark items."""
    words = words_of(text)
    hits = set()
    item_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                hits.update(range(start, start + width))
                item_ids |= matched_ids
    return len(words), sorted(hits), sorted(item_ids)


def make_benchmark(spark, texts):
    return make_df(spark, list(enumerate(texts)), "item_id long, text string")


def random_texts(seed, count, max_words):
    """Generate texts from a vocabulary small enough that matches of every length occur by chance."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(["a", "B", "é", "7,"], k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_query_matches_brute_force_ngram_search(spark):
    ngram_index = build_ngram_index(
        [(row["item_id"], row["text"]) for row in sample_rows("benchmark", "sf0.01")],
        10,
    )
    expected = []
    for row in sample_rows("documents", "sf0.01"):
        n_words, hits, item_ids = reference_hits(row["text"], ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, len(hits), len(item_ids), digest, bool(hits))
        )
    assert 0 < sum(row[-1] for row in expected) < len(expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir("sf0.01")), expected)


@pytest.mark.parametrize("sizes", ALL_SIZES)
def test_spans_and_item_ids_are_independent_of_shard_and_block_size(spark, sizes):
    texts = [*random_texts(0, 120, 40), *EDGE_CASE_TEXTS]
    items = [text for text in random_texts(1, 30, 9) if len(text) > 7] + [
        None,
        "",
        "?!",
        "TWO words",
        "東京",
        "école İstanbul",
    ]
    actual = collect_by_key(
        find_contamination(
            documents(spark, texts), make_benchmark(spark, items), 5, sizes
        ),
        "doc_id",
    )
    ngram_index = build_ngram_index(enumerate(items), 5)
    for doc_id, text in enumerate(texts):
        row, (n_words, hits, item_ids) = actual[doc_id], reference_hits(
            text, ngram_index
        )
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hits),
            item_ids,
            bool(hits),
        )
        assert [pos for start, end in row.spans for pos in range(start, end)] == hits
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:], strict=False)
        )


@pytest.mark.parametrize("sizes", ALL_SIZES)
def test_longest_matches_and_tie_breaking_match_brute_force(spark, sizes):
    texts = random_texts(2, 40, 30)
    items = [*random_texts(3, 25, 12), "absent a", None]
    expected = []
    for item_id, item_words in enumerate(map(words_of, items)):
        for start in range(len(item_words)):
            matches = [
                (-length, doc_id, pos)
                for doc_id, doc_words in enumerate(map(words_of, texts))
                for pos in range(len(doc_words))
                for length in range(1, len(item_words) - start + 1)
                if doc_words[pos : pos + length] == item_words[start : start + length]
            ]
            if matches:
                expected.append(
                    (str(item_id), start, -min(matches)[0], *min(matches)[1:])
                )
    actual = longest_matches(
        documents(spark, texts), make_benchmark(spark, items), sizes
    )
    assert_same_rows(actual.drop("item_hash"), expected)


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    docs = documents(spark, ["one two", "three four", "five six seven eight"]).coalesce(
        1
    )
    items = make_benchmark(
        spark,
        ["one two three four", "three four one two", "x y five six", "seven eight x y"],
    )
    assert (
        not find_contamination(docs, items, window_words=3)
        .filter("contaminated")
        .count()
    )


def test_very_long_and_periodic_texts_are_not_truncated(spark):
    periodic = "again and again " * 2000
    passage = prose(1, 12)
    docs = documents(spark, [periodic, f"{prose(0, 200_000)} {passage}"])
    actual = collect_by_key(
        find_contamination(docs, make_benchmark(spark, [periodic, passage])), "doc_id"
    )
    assert (actual[0].spans, actual[1].spans) == ([(0, 6000)], [(200_000, 200_012)])


def test_handles_null_ids_and_duplicate_rows(spark):
    leaked, clean = prose(0), prose(1)
    rows = [
        (None, leaked),
        (None, clean),
        (1, leaked),
        (1, leaked),
        (1, clean),
        (2, clean),
        (2, clean),
        (3, None),
    ]
    docs = make_df(spark, rows, "doc_id long, text string")
    items = make_df(
        spark,
        [(None, leaked), (10, leaked), (10, leaked), (9, leaked)],
        "item_id long, text string",
    )
    actual = find_contamination(docs, items).filter("contaminated")
    assert_same_rows(
        actual.select("doc_id", "n_hit", "item_ids"),
        [(key, 60, ["10", "9", None]) for key in (None, 1)],
    )
    assert_same_rows(
        remove_contaminated(docs, items), [row for row in rows if row[1] != leaked]
    )
    assert {row.doc_id for row in longest_matches(docs, items).collect()} == {None}


def test_handles_empty_tables_and_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [prose(0), prose(1)]), "text_hash", "shard", "block", "spans"
    )
    items = with_clashing_columns(
        make_benchmark(spark, [prose(0)]), "doc_id", "item_hash"
    )
    clean_df = remove_contaminated(docs, items)
    assert_clashing_columns_preserved(clean_df)
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [1]
    assert remove_contaminated(docs, items.limit(0)).count() == 2
    assert (
        find_contamination(docs.limit(0), items).count()
        == longest_matches(docs, items.limit(0)).count()
        == 0
    )


def test_small_benchmark_does_not_shuffle_text(spark):
    plan = physical_plan(benchmark_contamination(spark, sample_dir()))
    assert "Exchange" not in plan[plan.index("MapInArrow") :]


def test_stored_index_is_reusable_across_benchmarks_without_source_documents(
    spark, tmp_path
):
    texts = [*random_texts(7, 60, 30), *EDGE_CASE_TEXTS]
    docs = with_clashing_columns(documents(spark, texts), "shard_no", "order", "ids")
    CorpusIndex(spark, str(tmp_path)).build(docs.union(docs), shard_bytes=500)
    index = CorpusIndex(spark, str(tmp_path))
    results = []
    clean_ids = set(range(len(texts)))
    for seed, sizes in enumerate([SearchSizes(), SearchSizes(block_bytes=100)]):
        items = [
            *(text for text in random_texts(seed, 8, 20) if len(words_of(text)) > 3),
            None,
            "東京 😀😀",
        ]
        ngram_index, benchmark = build_ngram_index(enumerate(items), 5), make_benchmark(
            spark, items
        )
        results.append(find_contamination(index, benchmark, 5, sizes))
        actual = collect_by_key(results[-1], "doc_id")
        for doc_id, text in enumerate(texts):
            row = actual[doc_id]
            hits = [pos for span in row.spans for pos in range(*span)]
            assert (row.n_words, hits, row.item_ids) == reference_hits(
                text, ngram_index
            )
        clean_ids -= {
            doc_id
            for doc_id, text in enumerate(texts)
            if reference_hits(text, ngram_index)[1]
        }
        assert_same_rows(
            longest_matches(index, benchmark, sizes), longest_matches(docs, benchmark)
        )
    retained_ids = {
        row.doc_id
        for row in drop_flagged_documents(docs, results[0].union(results[1])).collect()
    }
    assert retained_ids == clean_ids and 10 < len(clean_ids) < 60


@pytest.mark.parametrize("sizes", [SearchSizes(), SearchSizes(block_bytes=20)])
def test_index_without_rows_or_words_returns_no_matches(spark, tmp_path, sizes):
    benchmark = make_benchmark(spark, ["one", "two"])
    docs = make_df(spark, [(None, None)], "doc_id long, text string")
    index = CorpusIndex(spark, str(tmp_path))
    assert (
        find_contamination(index.build(docs.limit(0)), benchmark, sizes=sizes).collect()
        == []
    )
    actual = find_contamination(index.build(docs), benchmark, sizes=sizes)
    assert_same_rows(
        actual.select("doc_id", "n_words", "contaminated"), [(None, 0, False)]
    )


def reference_leakage(item, texts, width):
    """Return an item's word count, leaked word count and longest match (length, item offset, doc ID, doc offset)."""
    words = words_of(item)
    leaked_positions = set()
    matches = []
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        for start, word in enumerate(words):
            for pos in (
                pos for pos, doc_word in enumerate(doc_words) if doc_word == word
            ):
                sizes = range(1, len(words) - start + 1)
                length = max(
                    size
                    for size in sizes
                    if words[start : start + size] == doc_words[pos : pos + size]
                )
                matches.append((length, start, doc_id, pos))
                leaked_positions.update(
                    range(start, start + length)
                    if length >= min(width, len(words))
                    else ()
                )
    longest = min(
        matches,
        key=lambda match: (-match[0], *match[1:]),
        default=(0, None, None, None),
    )
    return len(words), len(leaked_positions), *longest


@pytest.mark.parametrize("sizes", ALL_SIZES[1:])
def test_item_leakage_matches_brute_force(spark, sizes):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abcde", k=40)) for _ in range(8)),
    ]
    items = [
        (f"q{n}", " ".join(rng.choices("abcdef", k=rng.randint(1, 25))))
        for n in range(20)
    ]
    items += [
        (None, "two words"),
        ("null", None),
        ("blank", "?!"),
        ("new", "never seen"),
        ("q0", "Same line, too"),
    ]
    benchmark = with_clashing_columns(
        make_df(spark, items * 2, "item_id string, text string"), "item", "n_words"
    )
    actual = measure_item_leakage(documents(spark, texts), benchmark, 4, sizes).drop(
        "item_hash"
    )
    expected = [
        (item_id, *reference_leakage(item, texts, 4)) for item_id, item in items
    ]
    assert_same_rows(actual, expected)
    assert any(0 < n_leaked < n_words for _, n_words, n_leaked, *_ in expected)


def test_leakage_without_documents_or_items(spark):
    docs = documents(spark, ["one two"])
    benchmark = make_df(spark, [("q", "one two")], "item_id string, text string")
    assert_same_rows(
        measure_item_leakage(docs.limit(0), benchmark).drop("item_hash"),
        [("q", 2, 0, 0, None, None, None)],
    )
    assert measure_item_leakage(docs, benchmark.limit(0)).collect() == []
