"""Silver layer: typed feeds with derived columns, published as catalog tables.

Typing never drops a row.  Text that fails its declared type becomes NULL in
silver and is kept, with its key and load, in a ``<table>_rescued`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import labels as L
from courtline.functions import parsing as P
from courtline.operators import quality, tables
from courtline.operators.ranking import rank_within_groups
from courtline.session import run_folder
from courtline.sources import feeds

# Which raw columns are checked against which type, per dataset.
GAME_CHECKS = {"game_date": P.fails_date, "home_score": P.fails_int, "away_score": P.fails_int}
PLAYER_CHECKS = {"birth_date": P.fails_date}
TEAM_SEASON_CHECKS = {c: P.fails_decimal for c in feeds.TEAM_SEASON_DECIMALS}


# --- games -------------------------------------------------------------------

def typed_games(feed: DataFrame) -> DataFrame:
    """game_feed rows with a strict date (timestamp at midnight) and integer scores.

    Other business columns and batch_no pass unchanged; winner_team_id is kept
    as delivered.
    """
    out = []
    for c in feeds.GAME_COLUMNS:
        if c == "game_date":
            out.append(P.strict_timestamp(c).alias(c))
        elif c in ("home_score", "away_score"):
            out.append(P.trimmed_int(c).alias(c))
        else:
            out.append(F.col(c))
    return feed.select(*out, "batch_no")


def with_game_measures(typed: DataFrame) -> DataFrame:
    """Add game_year, game_result and total_goals (NULL if a score is missing)."""
    return typed.withColumns({
        "game_year": F.year("game_date"),
        "game_result": L.game_result("home_score", "away_score"),
        "total_goals": F.try_add(F.col("home_score"), F.col("away_score")),
    })


def silver_games_frame(feed: DataFrame) -> DataFrame:
    """Typed games with measures and two attendance rankings per game_year.

    rank_flag: attendance descending, ties share a rank and the next skips,
    NULL attendance last.  row_flag: the same order numbered 1..n, ties broken
    by game_id then batch_no.
    """
    return (feed.transform(typed_games)
                .transform(with_game_measures)
                .transform(rank_within_groups, "game_year", "attendance", ["game_id", "batch_no"]))


def games_rescued(feed: DataFrame) -> DataFrame:
    return quality.rescued_values(feed, "games", "game_id", GAME_CHECKS)


# --- players -----------------------------------------------------------------

def silver_players_frame(feed: DataFrame) -> DataFrame:
    """Typed players: strict birth_date, position label and status label.

    Text is not trimmed or recased, so ' PG' or 'pg' have no position label.
    """
    out = [P.strict_date(c).alias(c) if c == "birth_date" else F.col(c)
           for c in feeds.PLAYER_COLUMNS]
    return feed.select(*out, "batch_no").withColumns({
        "player_position": L.player_position("position"),
        "player_status": L.player_status("is_active"),
    })


def players_rescued(feed: DataFrame) -> DataFrame:
    return quality.rescued_values(feed, "players", "player_id", PLAYER_CHECKS)


# --- team seasons --------------------------------------------------------------

def silver_team_seasons_frame(feed: DataFrame) -> DataFrame:
    """Typed team seasons: decimal texts become doubles, corrupt ones NULL; rows kept."""
    out = [P.decimal_number(c).alias(c) if c in feeds.TEAM_SEASON_DECIMALS else F.col(c)
           for c in feeds.TEAM_SEASON_COLUMNS]
    return feed.select(*out, "batch_no")


def team_seasons_rescued(feed: DataFrame) -> DataFrame:
    return quality.rescued_values(feed, "team_seasons", "stat_id", TEAM_SEASON_CHECKS)


# --- regions -----------------------------------------------------------------

def silver_regions_frame(feed: DataFrame) -> DataFrame:
    """Region snapshots exactly as delivered, without technical columns."""
    return feed.select(*feeds.REGION_COLUMNS, "batch_no")


# --- publishing ----------------------------------------------------------------

def publish_silver(frame: DataFrame, name: str, root: str,
                   rescued: DataFrame | None = None, keep_schema: bool = False) -> DataFrame:
    """Publish a silver table (and its rescued values) under ``root``; return it read back."""
    if rescued is not None:
        tables.publish(rescued, f"{name}_rescued", f"{root}/{name}_rescued")
    if keep_schema:
        tables.publish_keep_schema(frame, name, f"{root}/{name}")
    else:
        tables.publish(frame, name, f"{root}/{name}")
    return frame.sparkSession.read.table(name)


# --- jobs (spark, data_dir) ------------------------------------------------------

def silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver.games (and silver.games_rescued) and return the table."""
    g = feeds.games(spark, data_dir)
    return publish_silver(silver_games_frame(g), "silver.games",
                          run_folder(spark, "silver_games"), games_rescued(g))


def silver_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver.players (and silver.players_rescued) and return the table."""
    p = feeds.players(spark, data_dir)
    return publish_silver(silver_players_frame(p), "silver.players",
                          run_folder(spark, "silver_players"), players_rescued(p))


def silver_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver.team_seasons (schema kept across runs) and return the table."""
    t = feeds.team_seasons(spark, data_dir)
    return publish_silver(silver_team_seasons_frame(t), "silver.team_seasons",
                          run_folder(spark, "silver_team_seasons"), team_seasons_rescued(t),
                          keep_schema=True)


def silver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver.regions and return the table."""
    r = feeds.regions(spark, data_dir)
    return publish_silver(silver_regions_frame(r), "silver.regions",
                          run_folder(spark, "silver_regions"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A quick look at n rows of the published silver games table."""
    cols = ["game_id", "game_date", "season", "home_score", "away_score", "attendance",
            "batch_no", "game_year", "game_result", "total_goals", "rank_flag", "row_flag"]
    return silver_games(spark, data_dir).select(*cols).limit(n)


def overwrite_keep_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that silver.team_seasons rejects overwrites that change its schema.

    Writes the typed team seasons, then tries an overwrite with an extra column
    and one with a changed type.  Both must fail; the table read afterwards
    still holds the first rows and schema.
    """
    root = run_folder(spark, "overwrite_keep_schema")
    frame = silver_team_seasons_frame(feeds.team_seasons(spark, data_dir))
    publish_silver(frame, "silver.team_seasons", root, keep_schema=True)
    attempts = [frame.withColumn("extra", F.lit(1)),
                frame.withColumn("wins", F.col("wins").cast("double"))]
    for bad in attempts:
        try:
            publish_silver(bad, "silver.team_seasons", root, keep_schema=True)
        except tables.SchemaMismatchError:
            continue
        raise AssertionError("an incompatible overwrite was accepted")
    return spark.read.table("silver.team_seasons")
