"""Pipeline stages that turn raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``, including extra columns
with any name. All stages process full texts of any length and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm import line_templates, mixing, packing, quality_rules, simhash
from tickerframe.llm.frames import nest_input_columns, with_stored_position

# Number of consecutive documents packed together. Longer runs pack more densely but preserve less of the mix order.
RUN_DOCUMENTS = 4096

# A text that retains less than this fraction of its bytes is treated as a near duplicate: only its edits remain.
MIN_RETAINED_FRACTION = 0.2


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality thresholds for their language and source, including null and empty texts.

    A null language or source forms its own group, thresholds are inclusive, and duplicate rows get the same result.
    """
    return quality_rules.filter_documents(docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first text that contains them, and update ``n_chars``.

    A document is dropped if it becomes blank or retains less than ``MIN_RETAINED_FRACTION`` of its bytes, because the
    remainder would escape near-duplicate detection. Texts that were already null or blank pass through, and identical
    texts stay identical.
    """
    texts = nest_input_columns(
        docs,
        (),
        doc_id=F.col("doc_id"),
        text=F.col("text"),
        size=F.octet_length("text"),
    )
    # Clear the nested copy of the text to avoid shuffling it twice.
    texts = texts.withColumn("row", F.col("row").withField("text", F.lit("")))
    is_unchanged = F.col("n_dropped_lines") == 0
    has_enough_text = F.col("text").rlike(r"\S") & (
        F.octet_length("text") >= MIN_RETAINED_FRACTION * F.col("size")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        line_templates.drop_template_lines(texts, keep_first=True)
        .filter(is_unchanged | has_enough_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per SimHash group. Duplicate rows share a group, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus at the same size so that every prefix weights each source by the square root of its size.

    Large sources are downsampled and small ones upsampled to meet the weights. A null source is treated like any other,
    and scheduling deadline ties are broken by source name. Rows are deduplicated on ``(doc_id, source)``, treating null
    ids as equal and keeping the row with the lowest text hash.
    """
    doc_keys = docs.select("doc_id", "source").distinct()
    join_key = F.struct("doc_id", "source")
    mixed = mixing.mix_sources(
        doc_keys, mixing.tempered_weights(mixing.source_sizes(doc_keys))
    )
    return (
        nest_input_columns(docs, (), key=join_key)
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy("key").orderBy(F.xxhash64("row.text"))
            ),
        )
        .filter(F.col("copy") == 1)
        .join(mixed.select(join_key.alias("key"), "position").hint("merge"), "key")
        .orderBy("position")
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into sequences of 2,048 tokens. Null texts are treated as empty.

    Sequence ids follow the stored order of ``docs`` run by run, so reading them in order preserves the source mix.
    Rows that were not read from Parquet form a single run. Duplicate rows are packed once per occurrence.
    """
    indexed = with_stored_position(docs.select("doc_id", "text"))
    run_id = F.expr(f"position div {RUN_DOCUMENTS}")
    return packing.pack_documents(indexed, max_tokens=2048, run=run_id).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
