import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm.embedding_links import TILE_ROWS, compare_tiles, link_embeddings


def table(spark, vectors):
    return spark.createDataFrame(
        [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)],
        "vec_id long, embedding array<float>, node int")


@pytest.mark.parametrize("tile_rows", [10, 1000])
def test_links_match_comparing_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(size=16) * spread for c in centres for spread in (0, 0, 0.1, 0.15, 0.2, 0.3)]
    vectors += [5 * vectors[0], 1e30 * vectors[1]]
    x = np.array(vectors, np.float32).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    label = np.arange(len(x))
    while (label != (new := np.array([label[row].min() for row in linked]))).any():
        label = new
    odd = [None, [], [0] * 16, [None] + [1] * 15, [float("nan")] * 16, [float("inf")] * 16, [1, 0, 0]]
    rows = link_embeddings(table(spark, vectors + odd), tile_rows=tile_rows).orderBy("vec_id").collect()
    assert [r.n_links for r in rows] == [*(linked.sum(axis=1) - 1), *[0] * len(odd)]
    assert [r.component_id for r in rows] == [*label, *range(len(x), len(x) + len(odd))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_empty_table(spark):
    assert link_embeddings(table(spark, [])).count() == 0


def test_a_dense_tile_takes_bounded_memory():
    close = np.random.default_rng(5).normal(size=(TILE_ROWS, 64)) * 0.01 + 1
    tile = pa.table({"node": np.arange(TILE_ROWS), "copies": np.ones(TILE_ROWS, np.int64), "embedding": list(close)})
    tracemalloc.start()
    links = compare_tiles(tile, None, None, 0.95)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links["links"].to_pylist()) == {TILE_ROWS - 1} and set(links["neighbour"].to_pylist()) == {0}
    assert peak < 250 << 20
