"""Small document tables for tests, with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, share int"

ODD_TEXTS = [None, "", " ", "\n", "one", "ONE", "Two words", "naïve café ▁ mark", "日本語 text 🙂 <s> </s>", "a\tb\r\nc  d",
             "x" * 5000, "tiny \x00 \x01 bytes", "the end</w> <|endoftext|> of", "don't it's we'll 42nd ＦＵＬＬ", "repeat me", "repeat me"]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents with columns whose names clash with names that operators use."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, None, "s", None, "clash", 7) for i, t in zip(ids, texts)], SCHEMA)
