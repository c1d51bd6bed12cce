"""Ready-to-run corpus jobs over a folder of tables.

Each takes ``(spark, folder)``, where ``folder`` holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``conversations`` as ``<folder>/<table>.parquet``, works on the whole
table and returns one result per row. Token vocabularies are read from the folder
that the environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrek.llm import decontamination, language_id, licenses, packing, phrases, prefix_trie, repeated_passages, repetition, secrets, simhash, token_counts, toxicity, url_filter
from tabletrek.llm.session import cut
from tabletrek.sources.tables import read_payload

#: Hosts, with the beginning of a path, whose pages are allowed or blocked.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words per shingle and greatest distance in bits of near duplicates.
SHINGLE_WORDS, RADIUS = 3, 2
MAX_TOKENS = 1024


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """Fold of a document, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.leaks(read_payload(spark, folder, "documents"), read_payload(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs, fold = read_payload(spark, folder, "documents"), _fold(4)
    model = language_id.fit(docs.filter(fold != 2))
    found = docs.select("doc_id", (fold == 2).alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return read_payload(spark, folder, "documents").select("doc_id", licenses.licences(F.col("text")).alias("licences"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    return simhash.near_duplicates(read_payload(spark, folder, "documents"), SHINGLE_WORDS, RADIUS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.pack(read_payload(spark, folder, "documents"), vocabulary_path(), capacity=2048, end_id=0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs, path = read_payload(spark, folder, "documents"), vocabulary_path()
    count = token_counts.token_count(F.col("text"), path, token_counts.frequent_pieces(docs, path))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept.

    Documents of under 50 words, or with over half of their words in repeated
    runs of three, fail at once; the others must repeat few long passages.
    """
    measures = F.col("m")
    found = read_payload(spark, folder, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("m"))
    failed = (measures.n_words < 50) | (100 * measures.n_repeat_words > 50 * measures.n_words)
    return found.select("doc_id", "m.*", failed.alias("base_failed"), (~failed & repetition.repeats_little(measures)).alias("kept"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, labels, fold = read_payload(spark, folder, "documents"), read_payload(spark, folder, "labels"), _fold(5)
    index = toxicity.fit(docs, labels.filter(fold != 0))
    scored = docs.select("doc_id", (fold == 0).alias("held_out"), toxicity.toxicity(F.col("text"), index).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address is allowed or blocked."""
    return url_filter.judge(read_payload(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.scan(read_payload(spark, folder, "documents"))
    # A second parameter of the condition would get a span's position in the list.
    count = lambda kind: F.size(F.filter("certain", lambda s: s.kind == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in secrets.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.col("certain")), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def standing_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words stick together most."""
    return phrases.collocations(read_payload(spark, folder, "documents"), least=100, top=2000)


def branching_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, after giving each the beginning of the one it branches off.

    Conversations come in fives: up to eight first turns, how many a checksum of
    the id says, are those of the first of the five.
    """
    own = cut(prefix_trie.turns_by_conversation(read_payload(spark, folder, "conversations")))
    shared = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    first = own.select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, 8).alias("beginning")).filter("first_id % 5 = 0")
    both = own.withColumn("shared", shared).join(first, F.expr("first_id = conv_id - pmod(conv_id, 5)"), "left")
    beginning = F.coalesce(F.slice("beginning", F.lit(1), F.col("shared")), F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("shared") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return prefix_trie.prefix_trie(both.select("conv_id", F.concat(beginning, rest).alias("turns")))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    left = repeated_passages.without_repeats(read_payload(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
