"""Answer token-budget questions for every context limit from one exact histogram of lengths.

Documents are aggregated by their encoded length before anything is moved, so what is shuffled and
kept is one row per distinct length. Suffix sums over these rows then give, for each length taken as a
context limit, how many documents are longer and how many tokens remain when texts are cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import SPLIT, encode_text, rank_file, read_ranks
from tidemark.session import saved

_BLOCK = 4096
_RUN = 10_000


def encoded_lengths(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; a null or empty text has no tokens.

    ``ranks`` is the path of a byte-level BPE rank file that every machine can read. The library that counts fails on
    very long runs without a break, such as a million spaces, so texts with a long run go through the transducer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        import tiktoken

        path = ranks or rank_file("byte_bpe_multi_50k.tiktoken")
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
        long_run = regex.compile(rf"\s{{{_RUN}}}|\S{{{_RUN}}}").search

        def size(text: str) -> int:
            return len(encode_text(text, path) if len(text) >= _RUN and long_run(text) else encoding.encode_ordinary(text))

        for batch in batches:
            sizes = [size(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def _suffix_sums(rows: DataFrame, length: str, **sums: Column) -> DataFrame:
    """Sums over each row and all with a greater length, block by block, so that no task gets all rows."""
    rows = rows.withColumn("block", F.floor(F.col(length) / _BLOCK))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("block").orderBy(F.desc(length)).rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.groupBy("block").agg(*(F.sum(c).alias(f"{name}_block") for name, c in sums.items()))
    blocks = blocks.select("block", *(F.coalesce(F.sum(f"{name}_block").over(later), F.lit(0)).alias(f"{name}_later") for name in sums))
    return rows.join(blocks, "block").select(*rows.columns, *((F.sum(c).over(within) + F.col(f"{name}_later")).alias(name) for name, c in sums.items())).drop("block")


def length_profile(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit.

    ``documents`` have exactly this length, ``documents_from`` and ``tokens_from`` count this length and
    above, ``truncated_total`` is the number of tokens left when longer texts are cut to the limit, and
    ``share_within`` is the share of documents that fit: the first row with a share of q or more holds
    the q-quantile. A limit between two rows cuts the same documents as the next row above it, so its total is
    ``truncated_total - (n_tokens - limit) * documents_from`` of that row. No rows give no rows.
    """
    # Written once, since the texts would otherwise be encoded again for the totals.
    counts = saved(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "length_counts")
    sums = _suffix_sums(counts, "n_tokens", documents_from=F.col("documents"), tokens_from=F.col("n_tokens") * F.col("documents"))
    totals = counts.agg(F.sum("documents").alias("all_documents"), F.sum(F.col("n_tokens") * F.col("documents")).alias("all_tokens"))
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")
    share = 1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents")
    return sums.join(F.broadcast(totals)).select(  # totals are one row
        "n_tokens", "documents", "documents_from", "tokens_from", cut.alias("truncated_total"), share.alias("share_within")
    )
