from collections import Counter, defaultdict

import pytest
from odd_rows import ODD_ROWS
from pyspark.sql import functions as F

from courtline.llm.sharding import fisher_yates, shard_of, with_slots, write_shards


@pytest.mark.parametrize("bucket_bytes", [50, 1 << 20])
def test_every_record_gets_one_place(make_documents, tmp_path, bucket_bytes):
    docs = make_documents([*ODD_ROWS, *((i, f"text {i}") for i in range(100, 180))])
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    orders = []
    for run in "ab":
        written = write_shards(docs.filter(F.col("doc_id") != 7), f"{tmp_path}/{run}", "doc_id", size, 4,
                               bucket_bytes=bucket_bytes)
        rows = with_slots(written).collect()
        places = defaultdict(list)
        for row in rows:
            places[row.shard].append(row.slot)
        assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
        assert {r.doc_id: r.text for r in rows} == {i: t for i, t in docs.select("doc_id", "text").collect() if i != 7}
        orders.append(sorted((r.shard, r.slot, r.doc_id) for r in rows))
    assert orders[0] == orders[1]
    assert [i for _, _, i in orders[0]] != sorted(i for _, _, i in orders[0])


def test_another_shard_takes_records_only_into_itself(spark):
    rows = spark.range(20_000).select(shard_of(F.col("id"), 10).alias("a"), shard_of(F.col("id"), 11).alias("b")).collect()
    assert all(r.a == r.b or r.b == 10 for r in rows)
    assert all(1500 < n < 2500 for n in Counter(r.a for r in rows).values())


def test_every_order_is_equally_likely():
    counts = Counter(tuple(fisher_yates(3, [seed])) for seed in range(6000))
    assert len(counts) == 6 and all(850 < n < 1150 for n in counts.values())


def test_empty_table(make_documents, tmp_path):
    written = write_shards(make_documents([]), f"{tmp_path}/none", "doc_id", F.lit(1))
    assert with_slots(written).count() == 0
