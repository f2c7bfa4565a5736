"""Prepare a document corpus for training: from raw documents to vocabulary pieces.

Each stage takes the documents that the one before it kept. Its result is written as Parquet and read
back before the next begins, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.contamination import find_contamination
from tidemark.llm.exact_copies import group_copies
from tidemark.llm.languages import UNKNOWN, fit_languages, identify_languages
from tidemark.llm.near_copies import near_copies
from tidemark.llm.pieces import encode_texts, read_pieces
from tidemark.session import saved
from tidemark.sources.tables import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ids were chosen, with all their columns as they were."""
    ids = chosen.select(chosen["doc_id"].alias("chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a language; the labelled ones among them are what is learnt from. Without any labels,
    every document that has a letter."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return _only(docs, found.where(found["lang_pred"] != UNKNOWN))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The last document of each text."""
    return _only(docs, group_copies(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles."""
    return _only(docs, near_copies(docs, shingle=5, percent=80).where("kept"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    return _only(docs, find_contamination(docs, read_table(spark, tables_dir, "benchmark"), size=10).where("n_hit = 0"))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every remaining document in its four best segmentations."""
    return encode_texts(docs, read_pieces(), count=4)


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark text", without_benchmark_text),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
