"""Shuffled shards of a corpus by a two-pass external shuffle.

The first pass scatters the records uniformly into buckets that fit in memory,
by seeded hashes of their ids.  The second reads one bucket at a time, brings it
into a random order by Fisher and Yates' method and writes it.  Every order of
the records is equally likely, and no pass ever sorts or holds the whole corpus.

A shard is a run of buckets.  Which shard a record belongs to depends on its id
and the number of shards alone, and one more shard takes records from the others
without moving any between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from courtline.llm.tables import read_table
from courtline.session import run_folder

SHARDS = 40
SEED = 1938
BUCKET_BYTES = 64 << 20
ROWS_AT_ONCE = 2048


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """Shard of a key: the shard whose seeded hash with the key is the smallest.

    The keys of one more shard are those for which its own hash is smaller still,
    so only these move.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(shard), key).alias("draw"), F.lit(shard).alias("shard"))
             for shard in range(shards)]
    return (F.least(*draws) if shards > 1 else draws[0])["shard"]


def fisher_yates(rows: int, seed: list[int]) -> np.ndarray:
    """A random order of ``rows`` row numbers: each place swaps with a random one not behind it."""
    generator = np.random.default_rng(seed)
    order = np.arange(rows)
    swaps = generator.integers(np.arange(rows), rows).tolist()
    taken = order.tolist()
    for place, other in enumerate(swaps):
        taken[place], taken[other] = taken[other], taken[place]
    return np.array(taken, np.int64)


def scatter(records: DataFrame, key: str, size: Column, shards: int, seed: int = SEED,
            bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """First pass: give each record its ``shard`` and its ``bucket``; also the buckets of each shard."""
    total = records.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    shard = shard_of(F.col(key), shards, seed)
    within = F.pmod(F.xxhash64(F.lit(-seed), F.col(key)), F.lit(per_shard)).cast("int")
    return (records.withColumn("shard", shard)
                   .withColumn("bucket", F.col("shard") * per_shard + within)), per_shard


def write_shards(records: DataFrame, folder: str, key: str, size: Column, shards: int = SHARDS,
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``records`` in random order as Parquet files under ``folder/shard=<n>``; returns them read back.

    Columns ``shard``, ``bucket`` and ``position`` are added (columns of these
    names in the input are replaced): a shard's records follow each other by
    bucket and position.  ``size`` estimates a record's bytes.  The same seed
    gives the same shards and the same order.  An empty table gives no files.
    """
    records = records.drop("shard", "bucket", "position")
    scattered, per_shard = scatter(records, key, size, shards, seed, bucket_bytes)
    schema = StructType([*scattered.schema.fields, StructField("position", LongType())])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        bucket = pa.Table.from_batches(held)
        # Records arrive in any order; the order of their ids makes a repeated task repeat its result.
        by_key = pc.sort_indices(bucket[key]).to_numpy()
        order = fisher_yates(bucket.num_rows, [seed, bucket["bucket"][0].as_py()])
        for start in range(0, len(order), ROWS_AT_ONCE):
            rows = by_key[order[start:start + ROWS_AT_ONCE]]
            part = bucket.take(rows).append_column("position", pa.array(np.arange(start, start + len(rows))))
            yield from part.cast(to_arrow_schema(schema)).combine_chunks().to_batches()

    # One task for each bucket.
    shuffled = scattered.repartitionById(shards * per_shard, F.col("bucket")).mapInArrow(shuffle, schema)
    shuffled.write.partitionBy("shard").parquet(folder)
    return records.sparkSession.read.schema(schema).parquet(folder)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, a record's place in its shard, counted without gaps from 0."""
    buckets = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = buckets.select("bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    return written.join(first, "bucket").withColumn("slot", F.col("first") + F.col("position")).drop("first")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 40 shards, and tell where each one went and would go with 41."""
    documents = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    written = write_shards(documents, f"{run_folder(spark, 'shards')}/documents", "doc_id", size)
    # Only these few columns move to find the slots, not the texts.
    facts = written.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                           "shard", "bucket", "position")
    return with_slots(facts).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
