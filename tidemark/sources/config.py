"""Table specs from the loader's JSON config: ``databases`` names databases, and each name is a key with a list of entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("table_name", "column_name", "starting_value", "batch_size")


def is_config(content: str) -> Column:
    """Whether a text is a JSON object."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(content)).startswith("OBJECT"), F.lit(False))


def config_entries(configs: DataFrame, content: str = "content") -> DataFrame:
    """One row per entry of each config: ``db_name``, its ``position`` in the list from 0, and its fields as text, whether they
    were written as text or as numbers. Missing fields are NULL. Texts that are no JSON object give no rows."""
    parsed = configs.where(is_config(content)).select(F.try_variant_get(F.try_parse_json(content), "$", "map<string,variant>").alias("config"))
    named = parsed.select("config", F.explode(F.array_distinct(F.try_variant_get(F.col("config")["databases"], "$", "array<string>"))).alias("db_name"))
    lists = named.select("db_name", F.posexplode(F.try_variant_get(F.col("config")[F.col("db_name")], "$", "array<variant>")).alias("position", "entry"))
    return lists.select("db_name", "position", *[F.try_variant_get("entry", f"$.{f}", "string").alias(f) for f in FIELDS])
