"""Turn raw documents into packed training sequences in five stages, writing each stage's output to storage.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <tables> <output>

Each stage processes the full output of the previous stage; see :mod:`tickerframe.llm.stages`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickerframe.llm import stages
from tickerframe.llm.frames import read_corpus_table
from tickerframe.session import build_session, new_work_dir
from tickerframe.sources.stored_table import store

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("line_dedup", stages.drop_template_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("mix_sources", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output_dir`` or the shared directory."""
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
