"""The landed feeds: column lists and readers.

Each feed row is one delivered record plus its delivery: ``batch_no`` (weekly
load number), ``file_id`` and ``landed_at``.  Feeds are stored as one Parquet
table per dataset under a data folder; readers select only the columns a job
asks for so the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Business columns of each feed, in delivered header order.
GAME_COLUMNS = [
    "game_id", "game_date", "season", "home_team_id", "away_team_id", "home_score",
    "away_score", "winner_team_id", "overtime", "attendance", "arena_id", "region_id",
    "quarter1_home", "quarter1_away", "total_fouls", "game_duration_min",
]
PLAYER_COLUMNS = [
    "player_id", "player_name", "position", "team_id", "region_id", "birth_date",
    "height_cm", "weight_kg", "jersey_number", "years_experience", "salary_usd",
    "is_active", "nationality", "draft_year", "draft_round", "college",
]
TEAM_SEASON_COLUMNS = [
    "stat_id", "team_id", "season", "wins", "losses", "win_pct", "pts_per_game",
    "opp_pts_per_game", "rebounds_per_game", "assists_per_game", "steals_per_game",
    "blocks_per_game", "fg_pct", "three_pt_pct", "ft_pct", "playoff_appearance",
    "region_id",
]
REGION_COLUMNS = ["region_id", "region_name", "country", "major_city", "notes"]

# Team-season figures delivered as decimal text.
TEAM_SEASON_DECIMALS = [
    "win_pct", "pts_per_game", "opp_pts_per_game", "rebounds_per_game",
    "assists_per_game", "steals_per_game", "blocks_per_game", "fg_pct",
    "three_pt_pct", "ft_pct",
]

DELIVERY_COLUMNS = ["batch_no", "file_id", "landed_at"]

# Feed table name, business columns and row key per dataset name.
DATASETS = {
    "games": ("game_feed", GAME_COLUMNS, "game_id"),
    "players": ("player_feed", PLAYER_COLUMNS, "player_id"),
    "team_seasons": ("team_season_feed", TEAM_SEASON_COLUMNS, "stat_id"),
    "regions": ("region_list", REGION_COLUMNS, "region_id"),
}


def feed_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, table: str,
              columns: list[str] | None = None) -> DataFrame:
    """Read one stored feed table, keeping only ``columns`` when given."""
    df = spark.read.parquet(feed_path(data_dir, table))
    return df.select(*columns) if columns else df


def games(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_feed(spark, data_dir, "game_feed", columns)


def players(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_feed(spark, data_dir, "player_feed", columns)


def team_seasons(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_feed(spark, data_dir, "team_season_feed", columns)


def regions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_feed(spark, data_dir, "region_list", columns)


def landed_files(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_feed(spark, data_dir, "landed_files", columns)


# Non-text column types of each dataset, used to type text (bronze) rows like the feeds.
COLUMN_TYPES = {
    "games": {"game_id": "bigint", "home_team_id": "bigint", "away_team_id": "bigint",
              "winner_team_id": "bigint", "overtime": "int", "attendance": "int",
              "arena_id": "bigint", "region_id": "bigint", "quarter1_home": "int",
              "quarter1_away": "int", "total_fouls": "int", "game_duration_min": "int"},
    "players": {"player_id": "bigint", "team_id": "bigint", "region_id": "bigint",
                "height_cm": "int", "weight_kg": "int", "jersey_number": "int",
                "years_experience": "int", "salary_usd": "bigint", "is_active": "int",
                "draft_year": "int", "draft_round": "int"},
    "team_seasons": {"stat_id": "bigint", "team_id": "bigint", "wins": "int", "losses": "int",
                     "playoff_appearance": "int", "region_id": "bigint"},
    "regions": {"region_id": "bigint"},
}


def typed_like_feed(bronze: DataFrame, dataset: str) -> DataFrame:
    """Bronze text rows with the feed's column types (text that is no number becomes NULL)."""
    types = COLUMN_TYPES[dataset]
    _, columns, _ = DATASETS[dataset]
    out = [F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in columns]
    return bronze.select(*out, F.col("batch_no").cast("int"), F.col("file_id").cast("long"))
