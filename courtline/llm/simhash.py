"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint's 64 bits are cut into two-bit segments, and each segment is
mapped to its number of set bits.  Changing one bit changes one count by one,
so the Manhattan distance between two documents' counts is never larger than
the number of bits in which their fingerprints differ.  The counts form a grid:
when at most ``k`` bits differ, then in one of ``k // 2 + 1`` stretches of the
grid the counts differ by one step at most.  A range join over neighbouring
cells of each stretch therefore finds every link, and the exact number of
differing bits is checked inside the join.

Copies share a fingerprint and enter the join once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import id_and_text, read_table
from courtline.operators.graph import connected_components
from courtline.session import shared_root

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, shingles, HASHES_AT_ONCE):
        stop = min(start + HASHES_AT_ONCE, shingles)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                              for i in range(start, stop)), "<u8", stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Column of :func:`text_fingerprint`."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _stretches(max_bits: int) -> list[tuple[int, int]]:
    """First segment and number of segments of each stretch of the grid."""
    count = max(2, max_bits // 2 + 1)  # a stretch of all segments would not fit a signed number
    if not 0 <= max_bits <= 2 * SEGMENTS - 2:
        raise ValueError(f"max_bits must be between 0 and {2 * SEGMENTS - 2}, not {max_bits}")
    bounds = [SEGMENTS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has each fingerprint once, in column ``fp``.
    """
    # The count of a segment's two bits, kept in place of the bits: both set is 2, one set is 1.
    fp, upper = F.col("fp"), F.shiftrightunsigned("fp", 1)
    counts = (F.shiftleft(fp.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS)), 1)
              .bitwiseOR(fp.bitwiseXOR(upper).bitwiseAND(F.lit(LOW_BITS))))
    cells, neighbours = [], []
    for number, (first, length) in enumerate(_stretches(max_bits)):
        cell = F.shiftrightunsigned("counts", 2 * first).bitwiseAND(F.lit((1 << 2 * length) - 1))
        own = F.struct(F.lit(number).alias("stretch"), cell.alias("cell"))
        cells.append(own)
        # One step up in one segment; the step down is found from the other side.
        steps = [F.when(F.shiftrightunsigned(cell, 2 * i).bitwiseAND(F.lit(3)) < 2,
                        F.struct(F.lit(number).alias("stretch"), (cell + F.lit(1 << 2 * i)).alias("cell")))
                 for i in range(length if max_bits else 0)]
        neighbours += [own, *steps]
    grid = prints.select("fp", counts.alias("counts"))
    at = grid.select(F.col("fp").alias("b"), F.inline(F.array(*cells)))
    near = (grid.select(F.col("fp").alias("a"),
                        F.inline(F.filter(F.array(*neighbours), lambda c: c.isNotNull()))))
    return (near.join(at, ["stretch", "cell"])
                .filter((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
                        & (F.col("a") != F.col("b")))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links.  A null text counts as empty; texts without
    words have fingerprint zero and link like any other.  Repeated input rows are
    returned as often as they come; an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    prints = (id_and_text(docs, id_col, text_col)
              .select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")).checkpoint())
    copies = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    first = copies.select(F.col("fp").alias("a"), F.col("node").alias("src"))
    second = copies.select(F.col("fp").alias("b"), F.col("node").alias("dst"))
    links = (near_fingerprints(copies, max_bits).join(first, "a").join(second, "b")
             .select("src", "dst"))
    groups = connected_components(copies.select("node"), links)
    labels = copies.join(groups, "node").select("fp", "component").checkpoint()
    return prints.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
