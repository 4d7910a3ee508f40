"""Streaming jobs over the game delivery stream.

Every job reads a delivery folder (one Parquet file per load, oldest first),
keeps its state under a checkpoint, and runs until the available input is
consumed.  Rerunning with no new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import labels as L
from courtline.functions import parsing as P
from courtline.operators.latest import first_per_key, latest_per_key
from courtline.operators import tables
from courtline.plans import silver
from courtline.sources import feeds
from courtline.streaming.segments import AppendLog, SegmentedTable
from courtline.streaming.source import delivery_stream, run_available


def _schema(spark: SparkSession, folder: str):
    return spark.read.parquet(folder).schema


def dedup_games(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 64
                ) -> DataFrame:
    """Pass on each game's first delivered row only, appending to a sink.

    Within a micro-batch each game keeps its row from the lowest load; games
    already in the sink (from earlier micro-batches) are dropped.  The sink is
    append-only and doubles as the set of seen games, so any grouping of loads
    into micro-batches, and any replay, gives the same sink.
    """
    sink = AppendLog(spark, f"{root}/first_deliveries")
    stream = delivery_stream(spark, folder, _schema(spark, folder), files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*feeds.GAME_COLUMNS, *feeds.DELIVERY_COLUMNS)
        firsts = first_per_key(rows, "game_id")
        seen = sink.rows(before=batch_id)
        if seen is not None:
            firsts = firsts.join(seen.select("game_id"), "game_id", "left_anti")
        sink.append(firsts, batch_id)

    run_available(stream.writeStream.foreachBatch(step), f"{root}/_checkpoint")
    return sink.rows()


def game_state(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 64
               ) -> DataFrame:
    """Keep the latest delivered, typed state of every game in a keyed table.

    Each micro-batch merges its newest row per game with the game's stored row;
    a row from a lower load never replaces one from a higher load, so replays
    and any grouping of loads into micro-batches give the same table.
    """
    table = SegmentedTable(spark, f"{root}/game_state", ["game_id"])
    stream = delivery_stream(spark, folder, _schema(spark, folder), files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        delivered = rows = silver.typed_games(batch).persist()
        old = table.rows(before=batch_id, touched=delivered)
        if old is not None:
            rows = delivered.unionByName(old)
        table.write(latest_per_key(rows, "game_id"), batch_id)
        delivered.unpersist()

    run_available(stream.writeStream.foreachBatch(step), f"{root}/_checkpoint")
    return table.rows()


def load_audit(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 64
               ) -> DataFrame:
    """Per load: rows, distinct games, games never delivered before, latest game date.

    Per-load figures come from the micro-batch holding the load.  Each game's
    first load is kept in a keyed table (the lowest load wins), and new games
    are counted from it.
    """
    stats = SegmentedTable(spark, f"{root}/load_stats", ["batch_no"])
    first_seen = SegmentedTable(spark, f"{root}/first_seen", ["game_id"])
    stream = delivery_stream(spark, folder, _schema(spark, folder), files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        per_load = (batch.groupBy("batch_no")
                         .agg(F.count(F.lit(1)).alias("rows"),
                              F.count_distinct("game_id").alias("games"),
                              F.max(P.strict_date("game_date")).alias("max_game_date")))
        # A load whose files fall into several micro-batches adds up: its files
        # hold disjoint games (copies of a row stay within one file).
        prior = stats.rows(before=batch_id)
        if prior is not None:
            touched = prior.join(per_load.select("batch_no"), "batch_no", "left_semi")
            per_load = (per_load.unionByName(touched).groupBy("batch_no")
                        .agg(F.sum("rows").cast("long").alias("rows"),
                             F.sum("games").cast("long").alias("games"),
                             F.max("max_game_date").alias("max_game_date")))
        stats.write(per_load, batch_id)
        firsts = batch.groupBy("game_id").agg(F.min("batch_no").alias("first_batch_no"))
        old = first_seen.rows(before=batch_id)
        if old is not None:
            touched = old.join(firsts.select("game_id"), "game_id", "left_semi")
            firsts = firsts.unionByName(touched).groupBy("game_id").agg(
                F.min("first_batch_no").alias("first_batch_no"))
        first_seen.write(firsts, batch_id)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(step), f"{root}/_checkpoint")
    new_games = (first_seen.rows().groupBy(F.col("first_batch_no").alias("batch_no"))
                 .agg(F.count(F.lit(1)).alias("new_games")))
    return (stats.rows().join(new_games, "batch_no", "left")
            .select("batch_no", "rows", "games",
                    F.coalesce("new_games", F.lit(0)).cast("long").alias("new_games"),
                    "max_game_date"))


def _new_first_rows(batch: DataFrame, seen: AppendLog, batch_id: int, columns: list[str]
                    ) -> DataFrame:
    """Each game's lowest-load row in the batch, for games not seen in earlier batches."""
    firsts = first_per_key(batch.select("game_id", "batch_no", *columns), "game_id")
    old = seen.rows(before=batch_id)
    if old is not None:
        firsts = firsts.join(old.select("game_id"), "game_id", "left_anti")
    return firsts


def _add_counts(increments: DataFrame, totals: SegmentedTable, keys: list[str],
                measures: list[str], batch_id: int) -> None:
    """Add a batch's increments to the running totals kept per key."""
    old = totals.rows(before=batch_id)
    rows = increments if old is None else increments.unionByName(old.select(*keys, *measures))
    merged = rows.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    totals.write(merged, batch_id)


def results_by_season(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 64
                      ) -> DataFrame:
    """Running count of games by year and result, each game counted at its first delivery.

    Each micro-batch counts the games it delivers for the first time (through
    their lowest-load row) and adds them to the stored totals.  The seen games
    and the totals are state kept beside the checkpoint; both are rebuilt from
    earlier micro-batches on a replay, so a restart never counts a game twice.
    """
    seen = AppendLog(spark, f"{root}/seen_games")
    totals = SegmentedTable(spark, f"{root}/results", ["game_year", "game_result"])
    stream = delivery_stream(spark, folder, _schema(spark, folder), files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = _new_first_rows(batch, seen, batch_id, ["game_date", "home_score", "away_score"])
        new = new.persist()
        seen.append(new.select("game_id"), batch_id)
        typed = new.select(
            F.year(P.strict_date("game_date")).alias("game_year"),
            L.game_result(P.trimmed_int("home_score"), P.trimmed_int("away_score"))
            .alias("game_result"))
        inc = typed.groupBy("game_year", "game_result").agg(F.count(F.lit(1)).alias("games"))
        _add_counts(inc, totals, ["game_year", "game_result"], ["games"], batch_id)
        new.unpersist()

    run_available(stream.writeStream.foreachBatch(step), f"{root}/_checkpoint")
    return totals.rows()


def weekly_attendance(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 64,
                      lateness_days: int = 28) -> DataFrame:
    """Weekly games and attendance by game date, dropping rows later than the limit.

    Lateness is judged per load: before load L the watermark is the latest
    game date among rows of earlier loads minus ``lateness_days``, and rows of
    L dated before it are dropped.  The latest date of every load is kept, so a
    load whose files fall into several micro-batches is judged the same way.  Among the kept rows each game counts once,
    through its lowest-load row, in the Monday week of its date.  The running
    maximum date, the counted games and the week totals are state kept beside
    the checkpoint, so loads may be grouped into micro-batches freely.  A week
    is final once the watermark passes its end.
    """
    seen = AppendLog(spark, f"{root}/counted_games")
    load_max = AppendLog(spark, f"{root}/load_max_dates")
    totals = SegmentedTable(spark, f"{root}/weeks", ["week_start"])
    stream = delivery_stream(spark, folder, _schema(spark, folder), files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        dated = (batch.select("game_id", "batch_no", "attendance",
                              P.strict_date("game_date").alias("game_date"))
                      .filter(F.col("game_date").isNotNull())).persist()
        here = dated.groupBy("batch_no").agg(F.max("game_date").alias("load_max"))
        # Latest date per load seen so far (earlier micro-batches and this one).
        # One row per load: a window over it without partitioning stays small.
        prior = load_max.rows(before=batch_id)
        per_load = here if prior is None else here.unionByName(prior)
        per_load = per_load.groupBy("batch_no").agg(F.max("load_max").alias("load_max"))
        earlier = F.max("load_max").over(Window.orderBy("batch_no")
                                         .rowsBetween(Window.unboundedPreceding, -1))
        marks = per_load.select("batch_no",
                                F.date_sub(earlier, lateness_days).alias("watermark"))
        kept = (dated.join(marks, "batch_no")
                     .filter(F.col("watermark").isNull() | (F.col("game_date") >= F.col("watermark"))))
        new = _new_first_rows(kept, seen, batch_id, ["game_date", "attendance"]).persist()
        seen.append(new.select("game_id"), batch_id)
        inc = (new.groupBy(F.to_date(F.date_trunc("week", "game_date")).alias("week_start"))
                  .agg(F.count(F.lit(1)).alias("games"),
                       F.coalesce(F.sum("attendance"), F.lit(0)).cast("long").alias("total_attendance")))
        _add_counts(inc, totals, ["week_start"], ["games", "total_attendance"], batch_id)
        load_max.append(here, batch_id)
        new.unpersist()
        dated.unpersist()

    run_available(stream.writeStream.foreachBatch(step), f"{root}/_checkpoint")
    return totals.rows()


def stage_games(spark: SparkSession, folder: str, root: str, view: str = "games_stage_stream"
                ) -> DataFrame:
    """Append typed game rows to a silver feed, then copy the feed into a stage table.

    The silver feed is an append-only Parquet file sink (one commit per
    micro-batch) registered as ``silver.games_feed``; the stage reads that
    table as a stream, is exposed as a streaming view under ``view``, and is
    written under ``root`` with its own checkpoint.  ``gold.games_stage`` then
    names that folder, whatever it named before.
    """
    feed_path = f"{root}/silver_games_feed"
    stream = delivery_stream(spark, folder, _schema(spark, folder), files_per_trigger=64)
    typed = stream.transform(silver.typed_games).transform(silver.with_game_measures)
    run_available(typed.writeStream.format("parquet").option("path", feed_path)
                  .outputMode("append"), f"{root}/_checkpoint_feed")
    tables.register(spark, "silver.games_feed", feed_path)
    spark.readStream.table("silver.games_feed").createOrReplaceTempView(view)
    stage = spark.table(view).writeStream.format("parquet").option("path", f"{root}/stage")
    run_available(stage, f"{root}/_checkpoint_stage")
    tables.register(spark, "gold.games_stage", f"{root}/stage")
    return spark.read.table("gold.games_stage")

