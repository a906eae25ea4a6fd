"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_by_key, make_df
from tests.llm import corpus
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, write_input_tables, prose
from tickerframe.llm import stages
from tickerframe.sources.stored_table import StoredTable, store

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"


def make_documents(spark, rows):
    records = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    return corpus.with_clashing_columns(
        make_df(spark, records, SCHEMA), "kept", "position", "n_dropped_lines", "length"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (n, prose(n, 150), "hot" if n < 60 else f"source{n % 6}") for n in range(120)
    ]
    with_boilerplate = [
        (n, f"{text}\nViewed {n} times", source) for n, text, source in clean[60:80]
    ]
    # Deliberately corrupted texts, and duplicates that differ only in whitespace.
    corrupted = [
        (200, None, "hot"),
        (201, "spam " * 100, "hot"),
        (202, prose(202, 150).replace(" ", "$$ "), "hot"),
    ]
    duplicates = [
        (300 + n, text.replace(" ", "  "), source) for n, text, source in clean[100:105]
    ]
    # An article and seven near-duplicates, each with one word appended to a different line.
    article = [prose(1000 + n, 40) for n in range(60)]
    variants = [
        [
            f"{line} Indeed." if index + 1 == n else line
            for index, line in enumerate(article)
        ]
        for n in range(8)
    ]
    near_duplicates = [
        (500 + n, "\n".join(lines), "hot") for n, lines in enumerate(variants)
    ]
    docs = make_documents(
        spark,
        [
            *clean[:60],
            *with_boilerplate,
            *clean[80:],
            *corrupted,
            *duplicates,
            *near_duplicates,
        ],
    )
    pieces = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, documents=docs), str(tmp_path / "out")
    )

    stage_outputs = [
        StoredTable(spark, f"{tmp_path}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for df in stage_outputs:
        assert df.dtypes == docs.dtypes
        corpus.assert_clashing_columns_preserved(df)
    filtered, line_deduped, doc_deduped = (
        collect_by_key(df, "doc_id") for df in stage_outputs[:3]
    )
    assert set(filtered) == {*range(120), *range(400, 405), *range(500, 508)}
    assert set(line_deduped) == {*range(120), *range(400, 405), 500}
    assert [doc_id for doc_id, row in line_deduped.items() if "Viewed" in row.text] == [
        60
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert set(doc_deduped) == {*range(120), 500} and doc_deduped[
        500
    ].text == "\n".join(article)
    mixed = stage_outputs[3].collect()
    assert (
        abs(
            sum(row.source == "hot" for row in mixed)
            - 121 * 61**0.5 / (61**0.5 + 6 * 10**0.5)
        )
        < 1
    )
    assert Counter(
        row.doc_id for row in pieces.filter("piece = 0").collect()
    ) == Counter(row.doc_id for row in mixed)


def test_every_prefix_meets_target_weights_with_skewed_sources(spark):
    sizes = {"large": 9000, "medium": 900, "small": 100}
    docs = make_documents(
        spark,
        [(n, "text", source) for source, size in sizes.items() for n in range(size)],
    )
    shares = {
        source: size**0.5 / sum(size**0.5 for size in sizes.values())
        for source, size in sizes.items()
    }
    mixed = stages.mix_sources(spark, docs, "").select("source", "doc_id").collect()
    source_counts = Counter()
    for length, row in enumerate(mixed, start=1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - length * share) < 1
            for source, share in shares.items()
        )
    repeats = {(source, count) for (source, _), count in Counter(mixed).items()}
    assert len(mixed) == 10_000 and repeats == {
        ("large", 1),
        ("medium", 2),
        ("medium", 3),
        ("small", 7),
        ("small", 8),
    }


def test_packed_sequences_meet_target_weights_within_each_run(
    spark, tmp_path, monkeypatch, spark_settings
):
    monkeypatch.setattr(stages, "RUN_DOCUMENTS", 12)
    spark_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 7,
        }
    )
    docs = make_documents(
        spark, [(n, prose(n, 5 + n), "abc"[n // 40]) for n in range(120)]
    ).withColumn("_metadata", F.lit(1))
    mixed = store(stages.mix_sources(spark, docs, ""), str(tmp_path))
    pieces = (
        stages.pack_sequences(spark, mixed, "")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert len(mixed.inputFiles()) > 17 and len(pieces) == 120
    for start in range(0, 120, 12):
        assert Counter(piece.doc_id // 40 for piece in pieces[start : start + 12]) == {
            0: 4,
            1: 4,
            2: 4,
        }


def test_every_stage_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *((n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, prose(0), None),
        *[(50, prose(1), "a")] * 2,
    ]
    docs = make_documents(spark, rows)
    counts = [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES]
    assert counts[:4] == [3, 13, 10, 12] and counts[4] > 13
    assert all(
        stage(spark, docs.limit(0), "").collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
