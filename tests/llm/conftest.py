import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from (doc_id, text) rows, with further columns that operators must not mind."""
    def make(rows):
        return (spark.createDataFrame([*rows], "doc_id long, text string")
                .withColumn("lang", F.lit(None).cast("string")).withColumn("shard", F.lit("own"))
                .withColumn("language", F.lit(7)).withColumn("fp", F.lit("own")))
    return make
