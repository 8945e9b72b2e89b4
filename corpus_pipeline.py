"""Cleans a corpus and packs it for training: good documents, each text once, without
repeated passages, in sequences of token ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns
the documents it keeps, with their columns, whatever these are called; the last one returns
packed sequences. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import nb_svm
from roadflow.llm.block_names import exact_duplicates
from roadflow.llm.packing import pack_documents
from roadflow.llm.queries import tokenizer_file
from roadflow.llm.repeated_phrases import remove_repeats
from roadflow.llm.signature_trees import similar_documents
from roadflow.llm.storage import discard, numbered, read_corpus, recorded, restored, written


_made_before: list[str] = []


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage whose intermediate tables go when the next one starts. By then its result has
    to be written, as ``run`` does; tables that the next stage's documents still need stay."""

    @wraps(work)
    def tidy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        _made_before[:] = discard(_made_before, docs)
        with recorded() as made:
            result = work(spark, docs, tables_dir)
        _made_before.extend(made)
        return result

    return tidy


@_stage
def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. A null text counts as empty;
    repeated rows are judged alike."""
    return nb_svm.good_documents(docs, read_corpus(spark, tables_dir, "labels"))


@_stage
def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id. Null and empty texts count
    as equal; of repeated ids one row stays."""
    rows = numbered(docs)
    named = rows.select(F.col("others.doc_id").alias("doc_id"), "row_id", "text")
    kept = exact_duplicates(named, keep=["row_id"]).where("kept").select("row_id")
    return restored(rows.join(kept, "row_id", "left_semi"), docs.columns)


@_stage
def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is linked by 80 % equal shingles of five words.
    Texts without words are linked with nothing and stay."""
    rows = numbered(docs)
    kept = similar_documents(rows, key="row_id", n=5, share=80).where("component_id = row_id").select("row_id")
    return restored(rows.join(kept, "row_id", "left_semi"), docs.columns)


@_stage
def unrepeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier row has, also one with the same
    id. Those of which nothing is left go; texts that lose nothing, null ones too, stay as
    they are. ``n_chars`` follows the text, if there is such a column."""
    left = remove_repeats(numbered(docs), key="row_id", keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        left = left.withColumn("others", F.col("others").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return restored(left, docs.columns)


@_stage
def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids packed into sequences of at most 4096, one row per piece of a document. A
    null text counts as empty, and an empty one is a single end token."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("repeated passages", unrepeated_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result written and read again."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
