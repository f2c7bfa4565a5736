"""The staged CSV dialect, as a relational database writes an export file.

* Fields are separated by ``,`` and records end with LF. There is no header.
* Text and times are enclosed in ``"``; numbers and booleans (``0``/``1``) are not.
* Inside a field a backslash escapes the next character: ``\\\\`` is a backslash, ``\\"`` a quote,
  ``\\r`` a carriage return, and a backslash before a line break keeps the break inside the field.
* NULL is ``\\N`` without quotes, so the text ``\\N`` itself is written ``"\\\\N"``.

Everything here is a built-in Spark expression (regular expressions and higher-order functions),
so parsing stays in the JVM and inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

# One record: runs of ordinary characters or backslash escapes, ended by an LF that no backslash
# escapes, or by the end of the text. Possessive quantifiers keep the Java regex engine from
# recursing once per character on long fields.
RECORD_PATTERN = r"((?:[^\\\n]++|\\[\s\S]?)*+)(?:\n|$)"

# One field: unquoted characters, escapes and closed quoted sections, up to a comma outside quotes.
FIELD_BODY = r'(?:[^,"\\]++|\\[\s\S]|"(?:[^"\\]++|\\[\s\S])*+")*+'
# A line whose end is escaped: the record goes on.
OPEN_LINE = r"(?<!\\)(?:\\\\)*+\\\z"
FIELD_PATTERN = r"(?:^|,)(" + FIELD_BODY + ")"
# A record whose quotes all close.
CLOSED_RECORD = r"^" + FIELD_BODY + r"(?:," + FIELD_BODY + r")*+$"

# Escape sequences and what they decode to; any other escaped character stands for itself.
ESCAPES = {"\\\\": "\\", '\\"': '"', "\\r": "\r", "\\\n": "\n", "\\n": "\n", "\\t": "\t", "\\0": "\x00"}

# Time text in a staged file: whole seconds with an optional fraction of up to six digits.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

OPEN_QUOTE, FIELD_COUNT, BAD_VALUE = "open_quote", "field_count", "bad_value"


# ---------------------------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------------------------

def _quote_text(c: Column) -> Column:
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\\n"))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _time_text(c: Column) -> Column:
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def encode_value(c: Column, dtype: T.DataType) -> Column:
    """One field in the dialect. Never NULL: a NULL value becomes the unquoted ``\\N``."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.concat(F.lit('"'), _time_text(c), F.lit('"'))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit('"'), F.date_format(c, "yyyy-MM-dd"), F.lit('"'))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                            T.FloatType, T.DoubleType)):
        text = c.cast("string")
    elif isinstance(dtype, T.StringType):
        text = _quote_text(c)
    else:
        raise TypeError(f"the staged dialect has no form for {dtype.simpleString()}; load it directly")
    return F.when(c.isNull(), F.lit(NULL_TOKEN)).otherwise(text)


def encode_line(schema: T.StructType) -> Column:
    """The whole record (without its LF) of a row with the given schema, columns in order."""
    return F.concat_ws(",", *[encode_value(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields])


# ---------------------------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------------------------

def split_records(content: Column) -> Column:
    """Array of the records of a file's text, each without the LF that ends it. The pattern always
    matches once more at the end of the text; that empty match is no record."""
    found = F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)
    return _let(found, lambda records: F.slice(records, F.lit(1), F.size(records) - 1))


def record_count(content: Column) -> Column:
    """Number of records in a file's text, bad ones included."""
    return F.size(split_records(content))


def decode_escapes(text: Column) -> Column:
    """Replace every backslash escape by the character it stands for, in one left-to-right pass."""
    tokens = F.regexp_extract_all(text, F.lit(r"\\[\s\S]?|[^\\]++"), 0)

    def one(tok: Column) -> Column:
        expr = F.when(F.substring(tok, 1, 1) != F.lit("\\"), tok)
        for seq, ch in ESCAPES.items():
            expr = expr.when(tok == F.lit(seq), F.lit(ch))
        return expr.otherwise(F.substring(tok, 2, 1))

    return F.array_join(F.transform(tokens, one), "")


def field_text(raw: Column) -> Column:
    """Decoded text of one raw field: NULL for unquoted ``\\N``; enclosing quotes removed."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    body = F.when(quoted, inner).otherwise(raw)
    decoded = F.when(F.instr(body, "\\") == 0, body).otherwise(decode_escapes(body))
    return F.when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(decoded)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Decoded field text as the column's type; NULL when the text does not fit the type."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(dtype))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.when(text.rlike(TIME_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_TEXT), text.try_cast(dtype))
    return text.try_cast(dtype)


def spread_files(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Spread whole files over the cluster's cores when the input is under-partitioned.

    Parsing is CPU-bound and a file is one row, so a table stored as a few large row groups would
    otherwise be parsed by a few tasks. The explicit partition count keeps adaptive execution from
    merging the partitions back.
    """
    if files.isStreaming:
        return files
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, path)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``: a one-element ``transform``. The optimizer
    may copy a column's expression into every place that reads it (a filter, several outputs);
    binding the costly parts this way keeps such copies cheap."""
    return F.get(F.transform(F.array(value), body), 0)


def parse_records(files: DataFrame, schema: T.StructType, content: str = "content",
                  keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """Every record of every file, parsed with ``schema``.

    Output columns: the ``keep`` columns, ``record_no`` (from 1 within its file), ``raw`` (the
    record text without its LF), ``reason`` (NULL for a good record, else ``open_quote``,
    ``field_count`` or ``bad_value``, tested in that order) and one typed column per schema field
    (NULL on bad records). A file is never split; when the scan yields fewer partitions than the
    cluster has cores, the files are first spread over that many tasks by path. Each record's
    fields are split and decoded once, whatever the caller filters on.
    """
    recs = spread_files(files).select(*[F.col(k) for k in keep], F.posexplode(split_records(F.col(content))).alias("_pos", "raw"))
    return parse_split(recs.withColumn("record_no", (F.col("_pos") + 1).cast("bigint")), schema, keep)


def parse_split(recs: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """The same for records that are split already, given as ``record_no`` and ``raw``."""
    n = len(schema.fields)
    raw = F.col("raw")

    def with_texts(texts: Column) -> Column:
        typed = F.struct(*[typed_value(F.get(texts, i), f.dataType).alias(f"v{i}") for i, f in enumerate(schema.fields)])

        def with_values(vals: Column) -> Column:
            bad_value = F.lit(False)
            for i in range(n):
                bad_value = bad_value | (F.get(texts, i).isNotNull() & vals[f"v{i}"].isNull())
            reason = (F.when(~raw.rlike(CLOSED_RECORD), F.lit(OPEN_QUOTE))
                      .when(F.size(texts) != n, F.lit(FIELD_COUNT))
                      .when(bad_value, F.lit(BAD_VALUE)))
            return F.struct(reason.alias("reason"), vals.alias("vals"))

        return _let(typed, with_values)

    texts = F.transform(F.regexp_extract_all(raw, F.lit(FIELD_PATTERN), 1), field_text)
    parsed = recs.select(*keep, "record_no", "raw",
                         _let(texts, with_texts).alias("_p"))
    good = F.col("_p.reason").isNull()
    out = [F.col(k) for k in keep] + [F.col("record_no"), F.col("raw"), F.col("_p.reason").alias("reason")]
    out += [F.when(good, F.col(f"_p.vals.v{i}")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return parsed.select(*out)
