"""Clean and pack the documents of a data folder for language-model training.

The stages run in order.  Each takes what its predecessor kept, and its result
is written as Parquet before the next one reads it, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.language import UNDETERMINED, language_of, learn_languages
from courtline.llm.packing import pack_documents
from courtline.llm.simhash import near_duplicate_groups
from courtline.llm.tables import read_table
from courtline.llm.toxicity import labelled_sample, learn_lexicon, toxicity
from courtline.session import run_folder

ROW = "__row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognisable language; texts without any letter go.

    If no document has a language to learn from, every text with a letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(language_of(docs["text"], model, spark)["lang"] != UNDETERMINED)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.filter(toxicity(docs["text"], lexicon) < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group; rows count, so repeated ids do not matter."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())  # the same whenever these stored files are read
    groups = near_duplicate_groups(rows, id_col=ROW)
    others = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into training windows."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
