"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the
documents table and ``folder`` holds the other tables, and works on all that the
stage before it kept. All stages but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrek.llm import decontamination, jobs, language_id, packing, secrets, simhash
from tabletrek.llm.session import cut
from tabletrek.session import work_dir
from tabletrek.sources.tables import read_payload


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those torn between two languages.

    If no document has a language label, languages can't be told apart, and only
    documents without a letter are dropped.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(F.col("text"), model, least_lead=0.05)
    return docs.filter((found.lang_pred != language_id.UNKNOWN) & ~found.ambiguous)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Where no copy has an id, one row of each fingerprint is kept.
    """
    found = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.RADIUS).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    texts = found.groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("fingerprint")).alias("print"), "text_hash").agg(F.count("*").alias("rows"))
    kept = cut(texts.groupBy("doc_id", "print").agg(F.min(F.struct("text_hash", "rows")).alias("kept")).select(F.col("doc_id").alias("kept_id"), "kept.*"))
    is_kept = docs.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(docs.text) == kept.text_hash)
    # Only rows that occur repeatedly need to be grouped, so most texts aren't shuffled for it.
    once, repeated = (docs.join(kept.filter(which), is_kept, "left_semi") for which in ("rows = 1", "rows > 1"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_leaks(docs, read_payload(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, jobs.vocabulary_path(), capacity=2048, end_id=0)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next."""
    docs, store = read_payload(spark, folder, "documents"), work_dir(spark, "corpus_pipeline")
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{store}/{i}_{name}")
        docs = spark.read.parquet(path)
    return docs
