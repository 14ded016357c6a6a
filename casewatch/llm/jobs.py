"""Jobs over a folder of text tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as Parquet. The jobs apply the operators to whole tables with
their production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import (
    bpe,
    decontaminate,
    language,
    lexical_search,
    line_chunks,
    main_text,
    quality,
    repeated_text,
    resampling,
    simhash,
    top_k,
    url_filter,
)
from casewatch.sources.tables import read_table
from casewatch.sources.workspace import job_dir, stored

#: Score from which a document counts as good.
GOOD = 0.3
#: Bytes from which a repeated passage of several lines is removed: shorter ones are brackets, labels and the like.
PASSAGE_BYTES = 60
#: Hosts and starts of paths that are allowed or blocked; the longest that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), bpe.shared_model(spark)).alias("r")).select("doc_id", "r.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands verbatim in the benchmark, and in which of its texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs, job_dir(spark, "line-chunks"), PASSAGE_BYTES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicates(docs, job_dir(spark, "simhash"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", quality.text_statistics(F.col("text")).alias("x"))
    measured = stored(measured, job_dir(spark, "quality"), "statistics")
    model = quality.fit_on_labels(measured, read_table(spark, data_dir, "labels"))
    scored = measured.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.scores(F.col("x"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_texts(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.as_integers(F.col("embedding")).alias("x"))
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, job_dir(spark, "top-k"), k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, rules, job_dir(spark, "url-filter")).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = quality.held_out(F.col("doc_id"))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.languages(F.col("text"), model, spark).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"), F.col("l.spans").alias("spans"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_text.remove_repeated_text(docs, job_dir(spark, "repeated-text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark, and its place among the five percent drawn by it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resampling.resample(docs, read_table(spark, data_dir, "benchmark"), job_dir(spark, "resampling"), percent=5, least_words=20, seed=42)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best by its words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical_search.search(docs, read_table(spark, data_dir, "benchmark"), job_dir(spark, "lexical-search"), k=10)
