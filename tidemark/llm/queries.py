"""The corpus operators applied to whole tables of a folder, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs
from tidemark.llm.boilerplate import remove_common_lines
from tidemark.llm.contamination import find_contamination
from tidemark.llm.exact_copies import group_copies
from tidemark.llm.languages import fit_languages, identify_languages
from tidemark.llm.licences import scan_licences
from tidemark.llm.near_copies import near_copies
from tidemark.llm.passages import remove_repeated_passages
from tidemark.llm.phrases import collocations, frequent_phrases
from tidemark.llm.pieces import encode_texts, read_pieces
from tidemark.llm.token_counts import encoded_lengths, length_profile
from tidemark.llm.urls import Rule, example_urls, fit_urls, judge_urls
from tidemark.llm.vector_codes import compress, with_label_errors
from tidemark.sources.tables import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat a 50-word window of an earlier one, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"), size=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the last copy of its text, which stays, and a digest of the text."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return group_copies(docs, carry=["text_sha256"])


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of texts that share 85 percent of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words it shares with ten-word benchmark windows and a digest of the items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by a checksum of the id, is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify_languages(docs, fit_languages(docs.where(~held_out)), held_out.alias("held_out"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def token_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and token totals of the corpus for every context limit."""
    return length_profile(encoded_lengths(read_table(spark, tables_dir, "documents")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), fit_urls(example_urls(spark)), URL_RULES)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_common_lines(read_table(spark, tables_dir, "documents"), site="source", min_sites=10)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as vocabulary pieces in its four best segmentations, a digest of the text decoded from
    them, and whether that is the document's text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"))
    encoded = encode_texts(docs, read_pieces(), count=4, carry=["text_sha256"], decode=True)
    digest = F.sha2("decoded", 256)
    return encoded.select("doc_id", "ids", "score", "alternatives", digest.alias("decoded_sha256"), digest.eqNullSafe(F.col("text_sha256")).alias("restored"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of its byte-pair tokens and digests of their ids and of the text decoded from them."""
    encoded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(frequent_phrases(read_table(spark, tables_dir, "documents"), longest=3, least=10), contained_percent=50, top=2000)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in four bytes, its error, and the error of its label."""
    coded = compress(read_table(spark, tables_dir, "embeddings"), "embedding", "vec_id", "label", parts=4, rounds=4)
    rows = with_label_errors(coded.rows)
    return rows.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(coded.sha256()).alias("codebooks_sha256"))
