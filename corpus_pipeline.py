"""The corpus pipeline: from raw documents to token ids for training.

Each stage works on all documents that the stage before it kept, and is written
as Parquet before the next one reads it. ``run`` applies the stages in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import bpe, decontaminate, jobs, line_chunks, quality, simhash
from casewatch.sources.tables import read_table
from casewatch.sources.workspace import job_dir, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other. Repeated rows share their
    score, and an empty table stays empty.
    """
    statistics = quality.text_statistics(F.col("text"))
    model = quality.fit_on_labels(docs.select("doc_id", statistics.alias("x")), read_table(spark, sf_dir, "labels"))
    return docs.where(quality.scores(statistics, model) >= jobs.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out multi-line passages that stand earlier in the corpus; every document stays, with what is left of its text.

    A column ``n_chars``, if there is one, is counted anew.
    """
    cleaned = line_chunks.remove_repeated_chunks(docs, job_dir(spark, "line-chunks"), jobs.PASSAGE_BYTES)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without a doc_id. Texts without words are one group."""
    return simhash.one_of_each_group(docs, job_dir(spark, "simhash"), shingle=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote the benchmark. Null and empty texts quote nothing and stay."""
    return decontaminate.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining texts into token ids, one row for each document; a null or empty text has none."""
    return bpe.encode_documents(docs, bpe.shared_model(spark))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is kept in the run's folder."""
    folder = job_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
