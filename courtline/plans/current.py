"""Current state of each feed: every key's latest delivery, typed on demand.

Jobs read only the raw columns they need, so the Parquet scan prunes the rest
and the per-key pick moves as little data as possible through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import parsing as P
from courtline.operators.latest import latest_per_key
from courtline.sources import feeds


def current_games(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Each game_id's latest row, raw ``columns`` only (plus game_id and batch_no)."""
    cols = ["game_id", "batch_no"] + [c for c in columns if c not in ("game_id", "batch_no")]
    return latest_per_key(feeds.games(spark, data_dir, cols), "game_id")


def current_players(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    cols = ["player_id", "batch_no"] + [c for c in columns if c not in ("player_id", "batch_no")]
    return latest_per_key(feeds.players(spark, data_dir, cols), "player_id")


def current_team_seasons(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    cols = ["stat_id", "batch_no"] + [c for c in columns if c not in ("stat_id", "batch_no")]
    return latest_per_key(feeds.team_seasons(spark, data_dir, cols), "stat_id")


def typed_scores(df: DataFrame) -> DataFrame:
    """Replace raw score text with integers (NULL when not an integer)."""
    return df.withColumns({"home_score": P.trimmed_int("home_score"),
                           "away_score": P.trimmed_int("away_score")})


def decided(df: DataFrame) -> DataFrame:
    """Games with both integer scores present and different; adds winner and loser ids."""
    h, a = F.col("home_score"), F.col("away_score")
    home_won = h > a
    return (df.filter(h.isNotNull() & a.isNotNull() & (h != a))
              .withColumns({"winner_id": F.when(home_won, F.col("home_team_id"))
                                          .otherwise(F.col("away_team_id")),
                            "loser_id": F.when(home_won, F.col("away_team_id"))
                                         .otherwise(F.col("home_team_id"))}))


def team_game_rows(games: DataFrame, extra: list[str]) -> DataFrame:
    """Two rows per decided game, one per team, with ``won`` true for the winner."""
    home = games.select(F.col("home_team_id").alias("team_id"), *extra,
                        (F.col("winner_id") == F.col("home_team_id")).alias("won"))
    away = games.select(F.col("away_team_id").alias("team_id"), *extra,
                        (F.col("winner_id") == F.col("away_team_id")).alias("won"))
    return home.unionByName(away)
