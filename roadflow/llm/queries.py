"""Each operator applied to its whole table, returning a compact row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import attention_lm, block_names, factorization, kmeans_tree, nb_svm, packing, page_templates, pair_tree_bpe, repeated_phrases, resampling, signature_trees
from roadflow.llm.storage import read_corpus


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays (the largest doc_id)."""
    docs = read_corpus(spark, tables_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    out = block_names.exact_duplicates(docs.withColumn("text_sha256", digest), keep=["text_sha256"])
    return out.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096, one row per piece."""
    docs = read_corpus(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("ids")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; from 0.3 on it counts as good."""
    docs, labels = (read_corpus(spark, tables_dir, t) for t in ("documents", "labels"))
    return nb_svm.score_quality(docs, labels).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; from 0.5 on it counts as toxic."""
    docs, labels = (read_corpus(spark, tables_dir, t) for t in ("documents", "labels"))
    return factorization.score_toxicity(docs, labels).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    return pair_tree_bpe.round_trip_digests(read_corpus(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_templates.extract_articles(read_corpus(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    return kmeans_tree.search(read_corpus(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_phrases.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined by 85 % equal shingles of four words, directly or through others."""
    return signature_trees.similar_documents(read_corpus(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, by word frequencies and by an attention model."""
    return attention_lm.score_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of those drawn."""
    docs, target = (read_corpus(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return resampling.resample(docs, target)
