"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = (1 << 63) - 1


def id_or_last(doc_id: str) -> Column:
    """The id as a number that orders a missing id after all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def id_or_null(doc_id: str) -> Column:
    return F.nullif(F.col(doc_id), F.lit(NO_ID))


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Size of all texts, to choose how many groups a job deals them into."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def pack(values: np.ndarray) -> bytes:
    """Compress integers that mostly rise in small steps."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(planes.reshape(8, count).T.copy().view(np.int64).ravel())
