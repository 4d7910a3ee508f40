"""Models trained with Spark ML on the current state of games, team seasons and players."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import labels as L
from courtline.plans.current import current_games, current_players, current_team_seasons, decided, typed_scores


def previous_season(season) -> F.Column:
    """The label before a 'YYYY-YY' season label ('2021-22' -> '2020-21'); NULL otherwise."""
    c = F.col(season) if isinstance(season, str) else season
    start = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.substring(c, 1, 4).cast("int"))
    return F.concat((start - 1).cast("string"), F.lit("-"), F.lpad((start % 100).cast("string"), 2, "0"))


def home_win_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided current games with both teams' previous-season win shares and the outcome."""
    seasons = current_team_seasons(spark, data_dir, ["team_id", "season", "wins", "losses"])
    record = (seasons.groupBy("team_id", "season")
                     .agg(F.sum("wins").alias("w"), F.sum("losses").alias("l"))
                     .select("team_id", F.col("season").alias("prior_season"),
                             L.share("w", F.col("w") + F.col("l")).alias("pct")))
    g = decided(typed_scores(current_games(
        spark, data_dir, ["season", "home_team_id", "away_team_id", "home_score", "away_score"])))
    g = g.withColumn("prior_season", previous_season("season"))
    home = record.select(F.col("team_id").alias("home_team_id"), "prior_season",
                         F.col("pct").alias("home_prior_pct"))
    away = record.select(F.col("team_id").alias("away_team_id"), "prior_season",
                         F.col("pct").alias("away_prior_pct"))
    return (g.join(home, ["home_team_id", "prior_season"])
             .join(away, ["away_team_id", "prior_season"])
             .filter(F.col("home_prior_pct").isNotNull() & F.col("away_prior_pct").isNotNull())
             .select("game_id", "season", "home_team_id", "away_team_id", "home_prior_pct",
                     "away_prior_pct",
                     (F.col("home_score") > F.col("away_score")).cast("double").alias("home_win")))


def home_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability from prior-season records: trained on earlier seasons, scored on the last.

    A logistic regression over the two prior win shares and their difference.
    Returns the scored games of the last season with the predicted probability.
    """
    data = home_win_features(spark, data_dir).withColumn(
        "pct_diff", F.col("home_prior_pct") - F.col("away_prior_pct")).persist()
    last = data.agg(F.max("season")).first()[0]
    train = data.filter(F.col("season") < F.lit(last))
    test = data.filter(F.col("season") == F.lit(last))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["home_prior_pct", "away_prior_pct", "pct_diff"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="home_win", maxIter=100),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("game_id", "season", "home_team_id", "away_team_id", "home_prior_pct",
                         "away_prior_pct", "home_win",
                         vector_to_array("probability")[1].alias("p_home_win"))


ARCHETYPE_FEATURES = ["height_cm", "weight_kg", "years_experience", "salary_usd"]


def player_archetypes(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster current players by standardized height, weight, experience and salary.

    Players missing a feature, or with height 0, are left out.  Returns each
    player's archetype (cluster index) with the raw features.
    """
    p = current_players(spark, data_dir, ARCHETYPE_FEATURES)
    p = p.dropna(subset=ARCHETYPE_FEATURES).filter(F.col("height_cm") > 0)
    p = p.select("player_id", *[F.col(c).cast("double").alias(c) for c in ARCHETYPE_FEATURES])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=ARCHETYPE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="archetype", k=k, seed=seed),
    ]).fit(p)
    return model.transform(p).select("player_id", *ARCHETYPE_FEATURES, "archetype")
