"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm import (
    decontamination,
    html_extraction,
    licenses,
    line_templates,
    mixing,
    neighbors,
    packing,
    quality_crf,
    quality_rules,
    sharding,
    simhash,
    token_alignment,
)
from tickerframe.llm.frames import read_corpus_table, text_or_empty
from tickerframe.llm.license_templates import FAMILY_NAMES, NOTICES
from tickerframe.session import new_work_dir


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's location and token id checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.pack_documents(
        _read_documents(spark, data_dir), max_tokens=2048, payload=checksum
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence ``labels`` and best ``score``. Base columns cover only licence family names."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = licenses.scan_licenses(
        _read_documents(spark, data_dir), FAMILY_NAMES + NOTICES
    )
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbors.nearest_neighbors(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def texts_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count lines matching recurring templates, keeping them only in each template's first document."""
    return line_templates.drop_template_lines(
        _read_documents(spark, data_dir), keep_first=True
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles, and its group at a Hamming distance of up to 3."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 20% of the labels from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, data_dir)
    model = quality_crf.fit_line_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return quality_crf.score_documents(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the thresholds for its language and source."""
    assessed = quality_rules.assess_documents(
        _read_documents(spark, data_dir, "lang", "source")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mix in blocks of four documents, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(
        docs, mixing.tempered_weights(mixing.source_sizes(docs)), block_size=4
    )


def shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 size-balanced shards and list the contents of the shard files.

    ``slot`` is a document's position in its shard. ``grown_shard`` is null because, with size-balanced sharding, a
    document's assignment after adding a shard depends on the next version of the slot map, not on its id.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, new_work_dir(spark, "shards"), n_shards=24
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a hash of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the alignment links by corpus frequency."""
    aligned = token_alignment.align_tokens(
        _read_documents(spark, data_dir), details=("pairs", "groups")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_alignments(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
