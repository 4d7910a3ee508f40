"""Reading the corpus tables, with the column handling the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns text operators need, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
