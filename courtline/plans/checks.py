"""Data-quality and reconciliation reports over the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import parsing as P
from courtline.functions.labels import share
from courtline.operators import quality
from courtline.operators.latest import latest_per_key
from courtline.plans import gold, silver
from courtline.plans.current import (
    current_games, current_players, current_team_seasons, decided, typed_scores,
)
from courtline.sources import feeds


def rescue_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered value that fails its declared type, with its row key and load."""
    g = feeds.games(spark, data_dir, ["game_id", "batch_no", *silver.GAME_CHECKS])
    p = feeds.players(spark, data_dir, ["player_id", "batch_no", *silver.PLAYER_CHECKS])
    t = feeds.team_seasons(spark, data_dir, ["stat_id", "batch_no", *silver.TEAM_SEASON_CHECKS])
    return (silver.games_rescued(g)
            .unionByName(silver.players_rescued(p))
            .unionByName(silver.team_seasons_rescued(t)))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and load: rows, rows with a failing value, latest parseable game date."""
    g = feeds.games(spark, data_dir, ["batch_no", *silver.GAME_CHECKS])
    p = feeds.players(spark, data_dir, ["batch_no", *silver.PLAYER_CHECKS])
    t = feeds.team_seasons(spark, data_dir, ["batch_no", *silver.TEAM_SEASON_CHECKS])
    r = feeds.regions(spark, data_dir, ["batch_no"])

    def audit(df: DataFrame, name: str, checks: dict, with_date: bool) -> DataFrame:
        latest = F.max(P.strict_date("game_date")) if with_date else F.lit(None).cast("date")
        failed = quality.any_failure(checks) if checks else F.lit(False)
        return (df.groupBy("batch_no")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if(failed).alias("rescued_rows"),
                       latest.alias("max_game_date"))
                  .select(F.lit(name).alias("dataset"), "batch_no", "rows", "rescued_rows",
                          "max_game_date"))

    return (audit(g, "games", silver.GAME_CHECKS, True)
            .unionByName(audit(p, "players", silver.PLAYER_CHECKS, False))
            .unionByName(audit(t, "team_seasons", silver.TEAM_SEASON_CHECKS, False))
            .unionByName(audit(r, "regions", {}, False)))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw game content, with its first load and number of copies."""
    rows = feeds.games(spark, data_dir, feeds.GAME_COLUMNS + ["batch_no"])
    return quality.dedup_exact(rows, feeds.GAME_COLUMNS)


def game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games delivered with more than one content, and the columns that changed.

    Contents collapse first (one row per game and content), then each game keeps
    its number of contents and its rows at the first and last load.
    """
    cols = feeds.GAME_COLUMNS
    body = [c for c in cols if c != "game_id"]
    rows = feeds.games(spark, data_dir, cols + ["batch_no"])
    contents = rows.groupBy(*cols).agg(F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi"))
    per_game = (contents.groupBy("game_id")
                .agg(F.count(F.lit(1)).alias("payloads"),
                     F.min(F.struct(F.col("lo").alias("b"), *body)).alias("first"),
                     F.max(F.struct(F.col("hi").alias("b"), *body)).alias("last"))
                .filter(F.col("payloads") >= 2))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in cols
        if c != "game_id"]))
    return per_game.select("game_id", "payloads", F.col("first.b").alias("first_batch_no"),
                           F.col("last.b").alias("last_batch_no"),
                           changed.alias("changed_columns"))


def derive_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region ids used by games or team seasons, where used, and whether listed."""
    g = feeds.games(spark, data_dir, ["region_id"]).filter(F.col("region_id").isNotNull()) \
        .groupBy("region_id").agg(F.lit(True).alias("in_games"))
    t = feeds.team_seasons(spark, data_dir, ["region_id"]).filter(F.col("region_id").isNotNull()) \
        .groupBy("region_id").agg(F.lit(True).alias("in_team_seasons"))
    listed = feeds.regions(spark, data_dir, ["region_id"]).groupBy("region_id") \
        .agg(F.lit(True).alias("listed"))
    used = g.join(t, "region_id", "full_outer")
    return (used.join(listed, "region_id", "left")
                .select("region_id",
                        F.coalesce("in_games", F.lit(False)).alias("in_games"),
                        F.coalesce("in_team_seasons", F.lit(False)).alias("in_team_seasons"),
                        F.coalesce("listed", F.lit(False)).alias("listed")))


# Referring columns checked for orphans: (source, column, what the id names).
ORPHAN_REFERENCES = [
    ("games", "home_team_id", "team"), ("games", "away_team_id", "team"),
    ("games", "winner_team_id", "team"), ("games", "arena_id", "team"),
    ("games", "region_id", "region"), ("players", "team_id", "team"),
    ("players", "region_id", "region"), ("team_seasons", "region_id", "region"),
]


def _references(df: DataFrame, source: str) -> DataFrame:
    """One row per non-NULL referring id of ``source``'s current rows: column, kind, id."""
    refs = [F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"),
                     F.col(c).cast("long").alias("id"))
            for s, c, k in ORPHAN_REFERENCES if s == source]
    return (df.select(F.explode(F.array(*refs)).alias("r"))
              .select(F.lit(source).alias("source"), "r.*")
              .filter(F.col("id").isNotNull()))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referring column: current rows and distinct ids pointing at no known team or region.

    Each feed's current rows are picked once and unpivoted into (column, id)
    pairs, so one anti-join against the known ids checks all eight columns.
    """
    known = (feeds.team_seasons(spark, data_dir, ["team_id"])
             .select(F.lit("team").alias("kind"), F.col("team_id").alias("id"))
             .unionByName(feeds.regions(spark, data_dir, ["region_id"])
                          .select(F.lit("region").alias("kind"), F.col("region_id").alias("id")))
             .filter(F.col("id").isNotNull()).distinct())
    g = current_games(spark, data_dir, ["home_team_id", "away_team_id", "winner_team_id",
                                        "arena_id", "region_id"])
    p = current_players(spark, data_dir, ["team_id", "region_id"])
    t = current_team_seasons(spark, data_dir, ["region_id"])
    refs = (_references(g, "games").unionByName(_references(p, "players"))
            .unionByName(_references(t, "team_seasons")))
    orphans = (refs.join(known, ["kind", "id"], "left_anti")
                   .groupBy("source", "column_name")
                   .agg(F.count(F.lit(1)).alias("orphan_rows"),
                        F.count_distinct("id").alias("orphan_ids")))
    every = spark.createDataFrame([(s, c) for s, c, _ in ORPHAN_REFERENCES],
                                  "source string, column_name string")
    return (every.join(orphans, ["source", "column_name"], "left")
                 .select("source", "column_name",
                         F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
                         F.coalesce("orphan_ids", F.lit(0)).cast("long").alias("orphan_ids")))


def team_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported wins of each team season against wins counted from its season's games."""
    t = current_team_seasons(spark, data_dir, ["team_id", "season", "wins"])
    g = decided(typed_scores(current_games(
        spark, data_dir, ["season", "home_team_id", "away_team_id", "home_score", "away_score"])))
    counted = (g.groupBy("season", F.col("winner_id").alias("team_id"))
                .agg(F.count(F.lit(1)).alias("game_wins")))
    return (t.join(counted, ["season", "team_id"], "left")
             .select("stat_id", "team_id", "season", F.col("wins").alias("reported_wins"),
                     F.coalesce("game_wins", F.lit(0)).cast("long").alias("game_wins"))
             .withColumn("difference", F.col("reported_wins") - F.col("game_wins")))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed region: latest name, teams, players, games and their mean attendance."""
    names = gold.latest_region_names(feeds.regions(spark, data_dir))
    t = (current_team_seasons(spark, data_dir, ["team_id", "region_id"])
         .groupBy("region_id").agg(F.count_distinct("team_id").alias("teams")))
    p = (current_players(spark, data_dir, ["region_id"])
         .groupBy("region_id").agg(F.count(F.lit(1)).alias("players")))
    g = (current_games(spark, data_dir, ["region_id", "attendance"])
         .groupBy("region_id").agg(F.count(F.lit(1)).alias("games"),
                                   F.avg("attendance").alias("avg_attendance")))
    out = names.join(t, "region_id", "left").join(p, "region_id", "left").join(g, "region_id", "left")
    return out.select("region_id", "region_name",
                      F.coalesce("teams", F.lit(0)).cast("long").alias("teams"),
                      F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                      F.coalesce("games", F.lit(0)).cast("long").alias("games"),
                      "avg_attendance")


def schema_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header against its dataset's remembered columns."""
    files = feeds.landed_files(spark, data_dir, ["file_id", "dataset", "batch_no", "header"])
    return header_drift(files)


def header_drift(files: DataFrame) -> DataFrame:
    """Compare headers with the header of each dataset's first file (lowest batch_no, file_id)."""
    first = (files.groupBy("dataset")
                  .agg(F.min(F.struct("batch_no", "file_id", "header")).alias("f"))
                  .select("dataset", F.col("f.header").alias("remembered")))
    j = files.join(first, "dataset")
    same = F.col("header") == F.col("remembered")
    return j.select(
        "file_id", "dataset", "batch_no", same.alias("same_columns"),
        F.array_except("header", "remembered").alias("added_columns"),
        F.array_except("remembered", "header").alias("missing_columns"),
        (~same & (F.array_sort("header") == F.array_sort("remembered"))).alias("order_changed"))


# Win percentage as a catalog function, defined once and called from SQL.
TEAM_FIGURES = ["pts_per_game", "opp_pts_per_game", "rebounds_per_game", "assists_per_game",
                "steals_per_game", "blocks_per_game", "fg_pct", "three_pt_pct", "ft_pct"]


def win_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each figure of a team season goes with its share of wins.

    One pass over the current team seasons gives all correlations.  A figure
    without two different values, or with only one share of wins, has none.
    """
    seasons = silver.silver_team_seasons_frame(latest_per_key(feeds.team_seasons(spark, data_dir), "stat_id"))
    played = seasons.withColumn("won", share("wins", F.col("wins") + F.col("losses"))).filter("won IS NOT NULL")
    measures = []
    for figure in TEAM_FIGURES:
        won = F.when(F.col(figure).isNotNull(), F.col("won"))
        varies = (F.min(figure) < F.max(figure)) & (F.min(won) < F.max(won))
        measures.append(F.struct(F.lit(figure).alias("figure"), F.count(figure).alias("team_seasons"),
                                 F.when(varies, F.corr(figure, won)).alias("correlation")))
    return played.agg(F.array(*measures).alias("figures")).select(F.inline("figures"))


WIN_PERCENTAGE_FUNCTION = """
CREATE OR REPLACE FUNCTION {name}(wins INT, losses INT)
RETURNS DOUBLE
RETURN round(try_divide(wins, wins + losses) * 100, 2)
"""


def register_win_percentage(spark: SparkSession, name: str = "silver.win_percentage") -> str:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(WIN_PERCENTAGE_FUNCTION.format(name=name))
    return name


def team_win_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current team seasons ranked by win percentage from their record (SQL function)."""
    fn = register_win_percentage(spark)
    current_team_seasons(spark, data_dir, ["team_id", "season", "wins", "losses"]) \
        .createOrReplaceTempView("current_team_seasons")
    return spark.sql(f"""
        SELECT stat_id, team_id, season, {fn}(wins, losses) AS win_percentage
        FROM current_team_seasons
        ORDER BY win_percentage DESC NULLS LAST
    """)
