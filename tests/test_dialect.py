"""The staged CSV dialect: the expression-based parser against a brute-force reader, and exact
round trips of hand-written odd values."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import dialect

from . import staged_reference as ref
from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_parser_matches_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    files = spark.read.parquet(f"{d}/staged_file.parquet")
    for table in ("wiki_page", "page_revision", "wiki_user"):
        schema = spark.read.parquet(f"{d}/{table}.parquet").schema
        kinds = [f.dataType.simpleString() for f in schema.fields]
        got = {(r["file_path"], r["record_no"]): (r["reason"], [r[c] for c in schema.fieldNames()])
               for r in dialect.parse_records(files.where(F.col("source_table") == table), schema).collect()}
        expected = {}
        for row in files.where(F.col("source_table") == table).select("file_path", "content").collect():
            for n, rec in enumerate(ref.split_records(row["content"]), start=1):
                reason, values = ref.parse_record(rec, kinds)
                expected[(row["file_path"], n)] = (reason, values if values is not None else [None] * len(kinds))
        assert got == expected


# Made-up rows with every awkward value the dialect must carry.
ODD_ROWS = [
    (1, "first", dt.datetime(2020, 1, 1, 0, 0, 0), True),
    (2, "a,b", dt.datetime(2020, 1, 1, 0, 0, 1), False),
    (3, 'say "hi"', dt.datetime(2020, 1, 2, 10, 0, 0), None),
    (4, "two\nlines", dt.datetime(2020, 1, 2, 10, 0, 0), True),
    (5, None, dt.datetime(2020, 1, 3, 8, 0, 0), False),
    (6, "", dt.datetime(2020, 1, 3, 9, 30, 0, 250000), True),
    (7, "undated", None, False),
    (8, "crlf\r\nend", dt.datetime(2020, 1, 4), True),
    (9, "trailing backslash\\", dt.datetime(2020, 1, 4), True),
    (10, "  padded  ", dt.datetime(2020, 1, 4), True),
    (11, "\\N", dt.datetime(2020, 1, 4), True),
    (12, "\\\\n not a newline", dt.datetime(2020, 1, 4), True),
    (13, "tab\there, émoji 🎉, é", dt.datetime(2020, 1, 4, 0, 0, 0, 1), True),
]
ODD_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("touched", T.TimestampNTZType()), T.StructField("flag", T.BooleanType())])


def test_round_trip_of_odd_values(spark):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    content = df.select(dialect.encode_line(ODD_SCHEMA).alias("line")).agg(
        F.concat(F.array_join(F.collect_list("line"), "\n"), F.lit("\n")).alias("content"))
    back = dialect.parse_records(content.withColumn("file_path", F.lit("x")), ODD_SCHEMA)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    rows = sorted(tuple(r) for r in back.select(*ODD_SCHEMA.fieldNames()).collect())
    assert rows == sorted(ODD_ROWS)


def test_encoded_line_format(spark):
    df = spark.createDataFrame([(1, 'q"\\\r\n', dt.datetime(2024, 3, 1, 1, 2, 3, 500), False, None)],
                               "id bigint, t string, ts timestamp_ntz, b boolean, n string")
    line = df.select(dialect.encode_line(df.schema)).first()[0]
    assert line == '1,"q\\"\\\\\\r\\\n","2024-03-01 01:02:03.000500",0,\\N'


def test_bad_records_are_classified(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    # Made-up broken lines: an open quote, an extra field, a non-number.
    content = '1,"ok"\n2,"open\n3,"x","extra"\nfour,"y"\n'
    got = dialect.parse_records(spark.createDataFrame([("f", content)], "file_path string, content string"), schema)
    assert [(r["record_no"], r["reason"]) for r in got.orderBy("record_no").collect()] == [
        (1, None), (2, "open_quote"), (3, "field_count"), (4, "bad_value")]


def test_records_lose_only_the_line_feed_that_ends_them(spark):
    # Made-up texts: an escaped line feed at the very end, a blank record, a last record without line feed.
    texts = spark.createDataFrame([("a\\\n",), ("a\n\nb",), ("a\n",), ("",), ("\n",)], "t string")
    got = [r[0] for r in texts.select(dialect.split_records(texts["t"])).collect()]
    assert got == [["a\\\n"], ["a", "", "b"], ["a"], [], [""]]
