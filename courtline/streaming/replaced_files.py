"""A bronze table that follows its landed files when they arrive again with other content.

Each run lists the landed files and reads those that are new or whose size or
modification time changed.  A file's content is known by its header and by
hashes summed over its lines, so files of any size are told apart by many tasks
and one that landed again unchanged loads nothing.

Rows are only ever added.  A log says for every file in which segment its
current rows lie, and readers take those alone.  Adding to the log is one step:
before it readers find all old rows of the files, after it all new ones.  A run
that stops before it leaves rows that nobody reads, and the next run loads the
files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtline.operators.tables import exists
from courtline.sources import landing
from courtline.streaming.ingest import BINARY_FILE_SCHEMA, FILES_AT_ONCE, BronzeIngest
from courtline.streaming.segments import SEGMENT, AppendLog, next_segment

# One row each time a file was looked at.  Its rows lie in segment stored_in, null if it never loaded;
# loaded lists its different contents so far; replaced_rows is set where rows took the place of others.
LOG = """file_key string, path string, modified timestamp, size long, header array<string>, content string,
         accepted boolean, stored_in long, n_rows long, replaced_rows long, loaded array<string>"""


class FollowedFiles:
    """Bronze table of one dataset's landed files under ``<bronze_root>/<dataset>``, each with its latest content.

    The first file's header is remembered.  A file with another one loads
    nothing; if it loaded before, those rows stay until it lands with the
    remembered header again.  A file that is gone from the folder keeps its rows.
    """

    def __init__(self, spark: SparkSession, landing_root: str, dataset: str, bronze_root: str,
                 manifest: DataFrame, files_at_once: int = FILES_AT_ONCE):
        self.spark, self.files_at_once = spark, files_at_once
        self.source = BronzeIngest(spark, landing_root, dataset, bronze_root, manifest)
        self.table = self.source.table
        self.log = AppendLog(spark, f"{self.source.state}/contents")

    def _latest(self) -> DataFrame:
        """The newest entry of every file."""
        rows = self.log.rows(with_segment=True)
        if rows is None:
            return self.spark.createDataFrame([], LOG)
        entry = F.struct(*(c for c in rows.columns if c != SEGMENT))
        return rows.groupBy("file_key").agg(F.max_by(entry, SEGMENT).alias("entry")).select("entry.*")

    def _touched(self) -> list[Row]:
        """New files and those with another size or time than before, in the order of their loads."""
        if not exists(self.spark, self.source.folder):
            return []
        files = (self.spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(self.source.folder)
                 .select(landing.file_key("path", self.source.dataset).alias("file_key"), "path",
                         F.col("modificationTime").alias("modified"), F.col("length").alias("size")))
        known = self._latest().select("file_key", F.struct("*").alias("old"))
        same = (F.col("old.modified") == F.col("modified")) & (F.col("old.size") == F.col("size"))
        return (files.join(known, "file_key", "left").filter(~F.coalesce(same, F.lit(False)))
                     .join(self.source.manifest, "file_key", "left")
                     .orderBy(F.asc_nulls_last("batch_no"), "file_id", "path").collect())

    def _contents(self, paths: list[str]) -> dict[str, str]:
        """Per file with any line, what tells its content from others: lines are counted and their hashes summed.

        The order of lines does not matter to a table, unless quoted fields may
        span lines; such files are hashed as a whole.
        """
        lines = self.spark.read.option("wholetext", self.source.multi_line).text(paths)
        total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "value").cast("decimal(20,0)"))
        found = lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.concat_ws(" ", F.count(F.lit(1)), total(1), total(2)).alias("content"))
        return dict(found.select(landing.file_key("path", self.source.dataset), "content").collect())

    def _load(self, files: list[Row]) -> None:
        """Bring the table up to date with some files, all in one step for its readers."""
        paths = [f.path for f in files]
        headers = {path: landing.header_columns(line) for path, line in landing.header_lines(self.spark, paths)}
        contents = self._contents(paths)
        first = next((headers[path] for path in paths if path in headers), None)
        columns = self.source.remembered() or (first and self.source.remember(first))
        accepted = {f.file_key: columns is not None and headers.get(f.path) == columns for f in files}
        content = {f.file_key: contents.get(f.file_key, "") for f in files}
        # The newest content loaded last; a rejected one in between did not change the rows.
        new = [f for f in files if accepted[f.file_key]
               and not (f.old and f.old.loaded and f.old.loaded[-1] == content[f.file_key])]
        segment, counts = next_segment(self.spark, self.table.root), {}
        if new:
            self.table.append(self.source.rows_of_files([f.path for f in new], columns, columns), segment)
            stored = self.table.rows(with_segment=True).filter(F.col(SEGMENT) == segment)
            counts = dict(stored.groupBy("file_key").count().collect())
        changed = {f.file_key for f in new}
        entries = []
        for f in files:
            key, old = f.file_key, f.old
            place = (old.stored_in, old.n_rows, None, old.loaded) if old else (None, None, None, [])
            if key in changed:
                earlier = [c for c in place[3] if c != content[key]]
                place = (segment, counts.get(key, 0), place[1], [*earlier, content[key]])
            entries.append((key, f.path, f.modified, f.size, headers.get(f.path), content[key], accepted[key], *place))
        self.log.append(self.spark.createDataFrame(entries, LOG), next_segment(self.spark, self.log.root))

    def run(self) -> DataFrame:
        """Load what is new or changed; returns the bronze table."""
        files = self._touched()
        with landing.few_listing_tasks(self.spark):
            for start in range(0, len(files), self.files_at_once):
                self._load(files[start:start + self.files_at_once])
        return self.bronze()

    def bronze(self) -> DataFrame | None:
        """The current rows of all files; ``revision`` counts the different contents that a row's file has loaded."""
        rows = self.table.rows(with_segment=True)
        if rows is None:
            return None
        current = self._latest().filter(F.col("stored_in").isNotNull()).select(
            "file_key", F.col("stored_in").alias(SEGMENT), F.size("loaded").alias("revision"))
        # At most one number for each step of a run; other segments are not read.
        segments = [r[0] for r in current.select(SEGMENT).distinct().collect()]
        return (rows.filter(F.col(SEGMENT).isin(segments)).join(current, ["file_key", SEGMENT])
                    .drop("file_key", SEGMENT))

    def replacements(self) -> DataFrame | None:
        """Each time a file's rows were replaced: the file, the rows it had and the rows it got."""
        log = self.log.rows()
        return None if log is None else log.filter(F.col("replaced_rows").isNotNull()).select(
            "file_key", "modified", F.col("replaced_rows").alias("old_rows"), F.col("n_rows").alias("new_rows"))


def follow_files(spark: SparkSession, landing_root: str, dataset: str, bronze_root: str,
                 manifest: DataFrame) -> DataFrame | None:
    """Bring a dataset's bronze table up to date with its landed files, replaced ones included."""
    return FollowedFiles(spark, landing_root, dataset, bronze_root, manifest).run()
