"""Tables maintained by micro-batches, stored as append-only segments.

``foreachBatch`` runs at least once per micro-batch: after a failure Spark
replays the batch.  These stores never rewrite files, and only ``maintain``
deletes any: the data of segments that merged files or snapshots replaced.  Micro-batch
``k`` writes segment ``k`` into a fresh attempt folder; a segment that already
has a committed attempt is not written again, and readers take exactly one
committed attempt per segment.  That makes every micro-batch's write
exactly-once, even for rows that legitimately repeat.

``SegmentedTable`` keeps rows per key: a key's current rows are those of the
latest segment that touched it, so a micro-batch rewrites only the keys it
touches.  Its files are partitioned by a hash of the key, and a read for some
keys leaves the other partitions alone.  ``AppendLog`` keeps every segment's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.tables import delete_own, in_fewer_files, note_own
from courtline.session import shared_root

SEGMENT = "__segment"
BUCKET = "__bucket"
KIND, NUMBER, ATTEMPT = "__kind", "__number", "__attempt"   # folders of a table, in this order
_EMPTY = "__empty"
_MARKER = "_SUCCESS"

# Most keys that are sent to every task at once; they take up to about a hundred megabytes.
FEW_KEYS = 1_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_segments(spark: SparkSession, root: str, kind: str = "segment") -> dict[int, str]:
    """Segment (or snapshot) number -> path of its first committed attempt, from one glob."""
    p, fs = _fs(spark, f"{root}/{KIND}={kind}/{NUMBER}=*/{ATTEMPT}=*/{_MARKER}")
    attempts: dict[int, list[str]] = {}
    for status in fs.globStatus(p) or []:
        attempt = status.getPath().getParent()
        folder = attempt.getParent().getName()
        attempts.setdefault(int(folder.split("=", 1)[1]), []).append(
            f"{root}/{KIND}={kind}/{folder}/{attempt.getName()}")
    return {k: sorted(v)[0] for k, v in attempts.items()}


def next_segment(spark: SparkSession, root: str) -> int:
    """The number after the last committed segment."""
    return max(committed_segments(spark, root), default=-1) + 1


def write_once(rows: DataFrame, root: str, segment: int, kind: str = "segment",
               tag: int | None = None, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``rows`` as ``segment`` unless a committed attempt exists; True if written.

    Rows carry ``tag`` (default: the segment number) in the segment column.
    """
    spark = rows.sparkSession
    if segment in committed_segments(spark, root, kind):
        return False
    _write_attempt(rows.withColumn(SEGMENT, F.lit(segment if tag is None else tag).cast("long")),
                   root, segment, kind, partition_by)
    return True


def _write_attempt(rows: DataFrame, root: str, number: int, kind: str, partition_by: tuple[str, ...] = ()) -> None:
    path = f"{root}/{KIND}={kind}/{NUMBER}={number}/{ATTEMPT}={uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    note_own(path)


def delete_replaced(spark: SparkSession, root: str, kind: str) -> None:
    """Delete the data of segments that were replaced by all but the newest merged files or snapshot.

    What the newest one replaced stays for those who still read it.  Markers stay
    too, as they tell which micro-batches are done.
    """
    done = sorted(committed_segments(spark, root, kind))
    if len(done) > 1:
        for number, path in committed_segments(spark, root).items():
            if number < done[-2]:
                delete_own(spark, path, keep_markers=True)
        if kind == "snapshot":  # each holds all rows, while merged files hold those since the ones before
            for path in [p for number, p in committed_segments(spark, root, kind).items() if number < done[-2]]:
                delete_own(spark, path)


def read_segments(spark: SparkSession, root: str, before: int | None = None,
                  since_snapshot: bool = False, merged: bool = False) -> DataFrame | None:
    """Committed segments older than ``before`` (all when None), or None if there are none.

    With ``since_snapshot``, the newest snapshot taken at or before ``before``
    replaces every segment older than it; with ``merged``, merged files do.
    """
    segs = committed_segments(spark, root)
    start, paths = None, []
    if since_snapshot:
        snaps = committed_segments(spark, root, "snapshot")
        usable = [k for k in snaps if before is None or k <= before]
        if usable:
            start = max(usable)
            paths.append(snaps[start])
    if merged:
        usable = {k: p for k, p in committed_segments(spark, root, "merged").items() if before is None or k <= before}
        start = max(usable, default=None)
        paths += [usable[k] for k in sorted(usable)]
    paths += [p for k, p in sorted(segs.items())
              if (before is None or k < before) and (start is None or k >= start)]
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop(KIND, NUMBER, ATTEMPT)


class SegmentedTable:
    """Rows identified by ``keys``, replaced key by key.

    Keys are dealt to ``buckets`` partitions by hash, so that a micro-batch reads
    only those of the keys it touches; their number is fixed for a table and
    should grow with its size, to a few gigabytes each.  A touched key without new rows has none
    from then on: a marker takes their place.

    Every ``compact_every`` segments the current rows are also written as a
    snapshot, so a read takes the newest snapshot plus the segments after it
    instead of every segment ever written.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], compact_every: int = 16, buckets: int = 8):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self.compact_every, self.buckets = compact_every, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _compare(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """The rows whose key is (or is not) among the keys of others; NULL equals NULL."""
        others = others.select(*(F.col(k).alias(f"__other_{k}") for k in self.keys)).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"__other_{k}")) for k in self.keys]
        return rows.join(others, same, how)

    def rows(self, before: int | None = None, touched: DataFrame | None = None) -> DataFrame | None:
        """Current rows of every key, from segments older than ``before`` when given.

        With ``touched``, a frame with the key columns, only the rows of its keys.
        """
        df = read_segments(self.spark, self.root, before, since_snapshot=True)
        if df is None:
            return None
        if touched is not None:
            # At most one number per bucket; as literals they keep other partitions from being read.
            found = [r[0] for r in touched.select(self._bucket().alias(BUCKET)).distinct().collect()]
            df = df.filter(F.col(BUCKET).isin(found))
            df = self._compare(df, self._known(df, touched), "left_semi")
        # NULL is a key value like any other here, so pick by window, not by join.
        newest = F.max(SEGMENT).over(Window.partitionBy(*self.keys))
        return (df.withColumn("__newest", newest)
                  .filter((F.col(SEGMENT) == F.col("__newest")) & ~F.col(_EMPTY))
                  .drop(SEGMENT, BUCKET, _EMPTY, "__newest"))

    def _known(self, stored: DataFrame, touched: DataFrame) -> DataFrame:
        """The touched keys that have stored rows.

        Only key columns are compared for it.  Most deliveries bring new keys, so few are left as a rule;
        every task then gets them all, and the stored rows stay where they are.
        """
        shared_root(self.spark)
        known = self._compare(touched.select(*self.keys).distinct(), stored, "left_semi").checkpoint()
        return F.broadcast(known) if known.count() <= FEW_KEYS else known

    def write(self, rows: DataFrame, segment: int, touched: DataFrame | None = None) -> bool:
        """Store the new rows of the keys touched by micro-batch ``segment``.

        Keys of ``touched`` that have no row in ``rows`` lose the rows they had.
        """
        rows = rows.withColumn(_EMPTY, F.lit(False))
        if touched is not None:
            gone = self._compare(touched.select(*self.keys).distinct(), rows, "left_anti")
            rows = rows.unionByName(gone.withColumn(_EMPTY, F.lit(True)), allowMissingColumns=True)
        written = self._store(rows, segment)
        if self.compact_every and (segment + 1) % self.compact_every == 0:
            self.compact(segment + 1)
        return written

    def _store(self, rows: DataFrame, segment: int, kind: str = "segment", tag: int | None = None) -> bool:
        # Rows of a bucket come together before they are written, in as many tasks as their size needs.
        rows = rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
        return write_once(rows, self.root, segment, kind, tag, (BUCKET,))

    def compact(self, upto: int) -> bool:
        """Snapshot the current rows as of the segments before ``upto``."""
        current = self.rows(before=upto)
        if current is None:
            return False
        return self._store(current.withColumn(_EMPTY, F.lit(False)), upto, "snapshot", upto - 1)

    def maintain(self) -> None:
        """Snapshot the current rows if segments followed the last snapshot, and delete outdated data.

        The table can no longer be read as it was before the last snapshot but one.
        """
        upto = next_segment(self.spark, self.root)
        if upto > max(committed_segments(self.spark, self.root, "snapshot"), default=0):
            self.compact(upto)
        delete_replaced(self.spark, self.root, "snapshot")


class AppendLog:
    """Rows appended per micro-batch, each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def append(self, rows: DataFrame, segment: int) -> bool:
        return write_once(rows, self.root, segment)

    def rows(self, before: int | None = None, with_segment: bool = False) -> DataFrame | None:
        """Every appended row (segments older than ``before`` when given)."""
        df = read_segments(self.spark, self.root, before, merged=True)
        if df is None or with_segment:
            return df
        return df.drop(SEGMENT)

    def maintain(self, below: int | None = None) -> None:
        """Merge the files of all segments (``below`` a number) that no earlier call merged; rows keep their segment.

        Each call handles only what was added since the last one, however large
        the table.  Segments added later must have higher numbers.
        """
        start = max(committed_segments(self.spark, self.root, "merged"), default=0)
        new = {k: path for k, path in committed_segments(self.spark, self.root).items()
               if k >= start and (below is None or k < below)}
        if new:
            paths = [new[k] for k in sorted(new)]
            rows = self.spark.read.option("basePath", self.root).parquet(*paths).drop(KIND, NUMBER, ATTEMPT)
            merged = in_fewer_files(rows, paths)
            if merged is not None:
                _write_attempt(merged, self.root, max(new) + 1, "merged")
        delete_replaced(self.spark, self.root, "merged")
