"""Links between embeddings whose cosine reaches a threshold, by exact tiled comparison.

All vectors are scaled to length one and rotated onto their principal axes,
which leaves every cosine as it is and moves most of a vector's length into its
first dimensions.  Tiles of vectors are compared pairwise on those dimensions
first.  The rest of a product cannot exceed the product of the two remaining
lengths, so a pair is given up as soon as its sum and that bound stay below the
threshold.  Pairs that survive all dimensions are checked in double precision.

Equal vectors are compared once, whatever their number.  Each pair of tiles
reports how many links a vector has and one tree for each connected group, never
the pairs themselves, so a dense group costs its size and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table
from courtline.operators.graph import connected_components
from courtline.session import shared_root

TILE_ROWS = 4096
ROWS_AT_ONCE = 512      # of a tile, multiplied together
PAIRS_AT_ONCE = 65536   # compared further after their first dimensions
AXES_SAMPLE = 4096      # vectors from which the principal axes are taken
FIRST_SHARE = 0.25      # of the dimensions, added up for every pair
ROUNDING = 1e-4         # more than single precision can lose in a product of unit vectors

LINKS = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("neighbour", pa.int64())])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, the axes of a bounded sample, longest first.

    The axes only decide how early a pair is given up, never whether it is a link.
    """
    rows = vectors.orderBy(F.xxhash64("node")).limit(AXES_SAMPLE).select("embedding").collect()
    by_length: dict[int, list] = {}
    for (embedding,) in rows:
        by_length.setdefault(len(embedding), []).append(embedding)
    axes = {}
    for length, sample in by_length.items():
        unit = _unit(np.array(sample, np.float64))
        axes[length] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked_pairs(one: np.ndarray, other: np.ndarray, axes: np.ndarray | None,
                 threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of unit vectors whose cosine is at least ``threshold``."""
    size = one.shape[1]
    turn = (lambda x: x) if axes is None else (lambda x: x @ axes)
    a, b = turn(one).astype(np.float32), turn(other).astype(np.float32)
    first = max(1, round(size * FIRST_SHARE))
    ends = [first, *range(2 * first, size, first), size]
    stages = [(done, upto, *(np.linalg.norm(x[:, upto:], axis=1) for x in (a, b))) for done, upto in zip(ends, ends[1:])]
    rest = [np.linalg.norm(x[:, first:], axis=1)[:, None] for x in (a, b)]
    # With the remaining length as one more dimension, a product is at once the bound.
    bounded_a, bounded_b = (np.hstack([x[:, :first], r]).astype(np.float32) for x, r in zip((a, b), rest))
    for start in range(0, len(a), ROWS_AT_ONCE):
        near = np.nonzero(bounded_a[start:start + ROWS_AT_ONCE] @ bounded_b.T >= threshold - ROUNDING)
        # In a dense tile nearly all pairs are left, and copies of all their vectors would not fit.
        for part in range(0, len(near[0]), PAIRS_AT_ONCE):
            rows, columns = (side[part:part + PAIRS_AT_ONCE] for side in near)
            rows = rows + start
            sums = np.einsum("ij,ij->i", a[rows, :first], b[columns, :first])
            for done, upto, left_a, left_b in stages:
                sums += np.einsum("ij,ij->i", a[rows, done:upto], b[columns, done:upto])
                alive = sums + left_a[rows] * left_b[columns] >= threshold - ROUNDING
                rows, columns, sums = rows[alive], columns[alive], sums[alive]
            exact = np.einsum("ij,ij->i", one[rows], other[columns]) >= threshold
            yield rows[exact], columns[exact]


def compare_tiles(one: pa.Table, other: pa.Table | None, axes: np.ndarray | None, threshold: float) -> pa.Table:
    """Links between two tiles, or within one: for each linked vector their number and a neighbour.

    The neighbours form a tree over every group that the links connect.
    """
    tiles = [one] if other is None else [one, other]
    nodes = np.concatenate([tile["node"].to_numpy() for tile in tiles])
    copies = np.concatenate([tile["copies"].to_numpy() for tile in tiles])
    vectors = [_unit(np.stack(tile["embedding"].to_numpy(zero_copy_only=False)).astype(np.float64)) for tile in tiles]
    links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for rows, columns in linked_pairs(vectors[0], vectors[-1], axes, threshold):
        if other is None:
            apart = rows < columns
            rows, columns = rows[apart], columns[apart]
        else:
            columns = columns + len(one)
        np.add.at(links, rows, copies[columns])
        np.add.at(links, columns, copies[rows])
        while len(rows):
            # Hook the larger root of each link to the smaller one, then shorten all paths.
            low, high = np.minimum(root[rows], root[columns]), np.maximum(root[rows], root[columns])
            apart = low != high
            rows, columns = rows[apart], columns[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
    found = np.nonzero(links)[0]
    return pa.table({"node": nodes[found], "links": links[found], "neighbour": nodes[root[found]]}, schema=LINKS)


def link_embeddings(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding", tile_rows: int = TILE_ROWS) -> DataFrame:
    """Compare all vectors and group those linked by a cosine of at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is its own).  Vectors that are null, zero or hold a null or non-finite
    part link with nothing, nor do vectors of different length with each other.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("embedding"))
    distinct = (rows.filter(usable(F.col("embedding"))).groupBy("embedding")
                    .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    tiles = max(1, -(-distinct.count() // tile_rows))
    shared = spark.sparkContext.broadcast(principal_axes(distinct))

    def compare(tile_pair: pa.Table) -> pa.Table:
        sides = [tile_pair.filter(pc.equal(tile_pair["tile"], t))
                 for t in sorted({tile_pair["low"][0].as_py(), tile_pair["high"][0].as_py()})]
        length = tile_pair["dimensions"][0].as_py()
        if not all(side.num_rows for side in sides):
            return LINKS.empty_table()
        return compare_tiles(sides[0], sides[1] if len(sides) > 1 else None, shared.value.get(length), threshold)

    # Each tile meets every other and itself once.
    tile = F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int")
    placed = (distinct.withColumn("tile", tile).withColumn("dimensions", F.size("embedding"))
                      .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))
    met = (placed.withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))
                 .drop("with").groupBy("dimensions", "low", "high")
                 .applyInArrow(compare, "node long, links long, neighbour long").checkpoint())
    groups = connected_components(
        distinct.select("node"), met.select(F.col("node").alias("src"), F.col("neighbour").alias("dst")))
    counts = met.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(groups, "node").join(counts, "node", "left")
                       .select("embedding", "component",
                               (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(classes, "embedding", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of at least 0.95, whatever their labels."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
