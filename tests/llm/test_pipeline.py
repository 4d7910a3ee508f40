import pytest
from odd_rows import ODD_ROWS
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_stages_keep_clean_documents_and_one_of_each_group(spark, tmp_path, make_documents, lang):
    # Made-up texts: one insult word marks all toxic documents.
    clean = [(i, f"a quiet story about the number {i * 7919} and " + " ".join(f"word{i * j}" for j in range(30)))
             for i in range(20, 60)]
    toxic = [(i, f"you moron {i} " + " ".join(f"term{i * j}" for j in range(30))) for i in range(60, 90)]
    make_documents([*ODD_ROWS, *clean, *toxic]).withColumn("lang", F.lit(lang)).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(20, 90)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    with_letters = {4, 5, 6, 7, *range(20, 90)}
    assert kept == [with_letters, with_letters - set(range(60, 90)), with_letters - {5, *range(60, 90)}]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[-1]


def test_an_empty_table_passes_through(spark, tmp_path, make_documents):
    make_documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
