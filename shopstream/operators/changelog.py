"""Change-log entries as messages: one JSON object per inserted row, for the topic of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.orders import INSERT, ROW_DATA

#: Columns that identify an entry; copies of it agree in them.
ENTRY_KEY = ["log_file", "log_pos"]


def subscribed(entries: DataFrame, schemas: list[str], tables: list[str] | None = None) -> DataFrame:
    """Entries of the named database schemas, and of the named tables if given.  Names match exactly."""
    chosen = entries.where(F.col("schema_name").isin(schemas))
    return chosen if tables is None else chosen.where(F.col("table_name").isin(tables))


def inserted_rows(entries: DataFrame) -> DataFrame:
    """The entries that hold newly inserted rows."""
    return entries.where((F.col("entry_type") == ROW_DATA) & (F.col("event_type") == INSERT))


def row_messages(entries: DataFrame) -> DataFrame:
    """A message for each row image: its position, ``topic`` (the table) and ``value``.

    ``value`` is a JSON object with the image's columns; texts stay texts and null stays null.
    """
    images = entries.select(*ENTRY_KEY, F.col("table_name").alias("topic"), F.posexplode("rows").alias("row_index", "image"))
    return images.where(F.col("image").isNotNull()).select(
        *ENTRY_KEY, "row_index", "topic", F.to_json("image", {"ignoreNullFields": "false"}).alias("value"))
