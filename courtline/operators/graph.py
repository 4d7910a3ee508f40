"""Iterative graph algorithms on DataFrames.

Each iteration is a join of the edge list with the current per-node values and
a grouped aggregate, so the work spreads over the cluster however many nodes
and edges there are.  Only scalars (convergence measures) reach the driver.
Every few iterations the per-node values are checkpointed to the session's
checkpoint directory, which cuts the lineage that iteration builds up and lets
a lost executor recompute from the last checkpoint instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import shared_root

CHECKPOINT_EVERY = 8


def materialize(df: DataFrame, step: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Materialize an iteration's values; checkpoint them every ``every`` iterations.

    An iteration whose new values read the old ones twice doubles its plan, so
    such loops checkpoint every iteration.
    """
    if step % every == 0:
        shared_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist()


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (src, dst) in both directions, without self loops."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes``: column ``node``; ``edges``: undirected (src, dst) pairs, in one
    or both directions.  Each round rewires the edges towards smaller ids: first
    every node's larger neighbours, then its smaller ones, are attached to the
    smallest id in reach.  The rewired edges end as one edge from each node to
    its component's smallest id, after a number of rounds that grows with the
    logarithm of the component's size, so long chains finish too.
    """
    shared_root(nodes.sparkSession)
    links = (edges.filter(F.col("src") != F.col("dst"))
                  .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                  .distinct().checkpoint(eager=True))
    before = _fingerprint(links)
    while before[0]:
        links = _attach_smaller(_attach_larger(links)).checkpoint(eager=True)
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (nodes.select("node").distinct()
                 .join(links.select(F.col("hi").alias("node"), "lo"), "node", "left")
                 .select("node", F.coalesce("lo", "node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of an edge set; unchanged means converged."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _attach_larger(links: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest id among it and its neighbours."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("low")).withColumnRenamed("hi", "lo")
    return (links.join(smallest, "lo", "left")
                 .select("hi", F.coalesce("low", "lo").alias("lo")).distinct())


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = links.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.filter(F.col("hi") != F.col("lo")).unionByName(
        smallest.select("hi", F.col("low").alias("lo"))).distinct()


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")


def pagerank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 10_000) -> DataFrame:
    """PageRank over weighted directed edges, dangling nodes spreading uniformly.

    ``nodes``: column ``node``; ``weights``: (src, dst, w).  Scores start at
    1/N and iterate PR(t) = (1-d)/N + d * (sum_u PR(u) w(u,t)/W(u) + D/N),
    where D is the total score of nodes without out-edges, until no score
    moves by more than ``tol``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pr"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("w_out"))
    trans = (weights.join(out_w, "src")
                    .select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))).persist()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    rank = (nodes.select("node").join(has_out, "node", "left")
                 .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"),
                         F.lit(1.0 / n).alias("pr"))).persist()
    d_mass = rank.agg(F.sum(F.when(F.col("dangling"), F.col("pr")))).first()[0] or 0.0
    for step in range(1, max_iter + 1):
        contrib = (trans.join(rank.select(F.col("node").alias("src"), "pr"), "src")
                        .groupBy(F.col("dst").alias("node"))
                        .agg(F.sum(F.col("p") * F.col("pr")).alias("c")))
        base = (1.0 - damping) / n + damping * d_mass / n
        new = (rank.join(contrib, "node", "left")
                   .select("node", "dangling", F.col("pr").alias("old"),
                           (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("pr")))
        new = materialize(new, step, every=1)
        # One pass gives both the largest move and the next dangling mass.
        moved, d_mass = new.agg(F.max(F.abs(F.col("pr") - F.col("old"))),
                                F.sum(F.when(F.col("dangling"), F.col("pr")))).first()
        d_mass = d_mass or 0.0
        rank.unpersist()
        rank = new.select("node", "dangling", "pr")
        if moved is not None and moved <= tol:
            break
    else:
        raise RuntimeError(f"scores have not settled after {max_iter} iterations")
    return rank.select("node", "pr")
