"""The text operators applied to the tables of a dataset folder.

Each job takes (spark, folder), reads ``documents`` and what else it needs whole,
and returns its operator's rows with the digests and folds that reports want.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, decontamination, exact, lines, passages, private, quality, simhash, toxicity, whitening, word_bpe
from cartwheel.llm.common import fold_of
from cartwheel.sources.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score, predicted.  Learns from
    the labels of four folds of five; the fifth is marked as held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(documents, labels, fold_of("doc_id", 5) != 0)
    return _with_fold(toxicity.score(documents, model), fold_of("doc_id", 5) == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document: doc_id, held_out, score, predicted.  Learns from
    the labels of two folds of three; the other is marked as held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    net = quality.train(documents, labels, fold_of("doc_id", 3) != 1)
    return _with_fold(quality.score(documents, net), fold_of("doc_id", 3) == 1)


def _with_fold(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate group of each document and a digest of its normalised text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    documents = documents.withColumn("text_sha256", F.sha2(F.encode(exact.normalised(), "UTF-8"), 256))
    found = exact.exact_duplicates(documents, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and decoded bytes.  The rank
    file is looked up in ``tokenizers``, by default the folder in TOKENIZER_DIR."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.token_ids(read_table(spark, folder, "documents"), ranks)


def document_word_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """As :func:`document_tokens`, with the vocabulary of marked word ends."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.token_ids(read_table(spark, folder, "documents"), vocabulary)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's values in the four strongest components of all embeddings."""
    return whitening.whitened(read_table(spark, folder, "embeddings"))


def documents_without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that repeat or nearly repeat earlier ones."""
    return lines.without_similar_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without sentences of passages that occurred before."""
    return passages.without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, first_word, similarity."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: how many pattern matches of each kind it has,
    a digest of their places, and the places of all spans, as kind:start:end."""
    found = private.personal_data(read_table(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["until"])), ",")
    count = lambda kind: F.size(F.filter("matches", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private.KINDS), F.sha2(text("matches"), 256).alias("base_sha256"),
                        text("spans").alias("spans"))
