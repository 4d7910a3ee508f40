"""Game analytics over the current state of every game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import labels as L
from courtline.functions import parsing as P
from courtline.operators import quality
from courtline.operators.latest import first_per_key, latest_per_key
from courtline.operators.ranking import rank_within_groups, running_totals, top_ties_per_group
from courtline.plans.current import current_games, decided, team_game_rows, typed_scores
from courtline.plans import silver
from courtline.sources import feeds

# Rank accuracy for approximate percentiles: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 1000


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("game_date", P.strict_date("game_date")) \
             .withColumn("game_year", F.year("game_date"))


def game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game_year and result: games, total points and mean attendance."""
    g = current_games(spark, data_dir, ["game_date", "home_score", "away_score", "attendance"])
    g = silver.with_game_measures(typed_scores(g).withColumn("game_date",
                                                             P.strict_timestamp("game_date")))
    return (g.groupBy("game_year", "game_result")
             .agg(F.count(F.lit(1)).alias("games"),
                  F.sum("total_goals").cast("long").alias("total_points"),
                  F.avg("attendance").alias("avg_attendance")))


def arena_attendance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arena and year: games, games with a count, mean and highest attendance."""
    g = _dated(current_games(spark, data_dir, ["game_date", "arena_id", "attendance"]))
    return (g.filter(F.col("game_date").isNotNull())
             .groupBy("arena_id", "game_year")
             .agg(F.count(F.lit(1)).alias("games"),
                  F.count("attendance").alias("attended_games"),
                  F.avg("attendance").alias("avg_attendance"),
                  F.max("attendance").alias("max_attendance")))


def attendance_leaders(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The best-attended games of each year; ties share a rank, so a year may give more."""
    g = _dated(current_games(spark, data_dir, ["game_date", "attendance"]))
    g = g.filter(F.col("game_year").isNotNull() & F.col("attendance").isNotNull())
    return (top_ties_per_group(g.select("game_year", "game_id", "attendance"),
                               "game_year", "attendance", top)
            .select("game_year", "game_id", "attendance", "rank_flag"))


def home_court_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of decided games won by the home team."""
    g = _dated(typed_scores(current_games(
        spark, data_dir, ["game_date", "home_team_id", "away_team_id", "home_score", "away_score"])))
    g = decided(g).filter(F.col("game_year").isNotNull())
    return (g.groupBy("game_year")
             .agg(F.count(F.lit(1)).alias("games"),
                  F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"))
             .withColumn("home_win_share", L.share("home_wins", "games")))


def first_quarter_lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how often the side ahead after the first quarter won the game."""
    g = _dated(typed_scores(current_games(
        spark, data_dir, ["game_date", "home_score", "away_score", "quarter1_home", "quarter1_away"])))
    h, a = F.col("home_score"), F.col("away_score")
    qh, qa = F.col("quarter1_home"), F.col("quarter1_away")
    counted = g.filter(F.col("game_year").isNotNull() & h.isNotNull() & a.isNotNull() & (h != a)
                       & qh.isNotNull() & qa.isNotNull() & (qh != qa))
    converted = ((qh > qa) & (h > a)) | ((qh < qa) & (h < a))
    return (counted.groupBy("game_year")
                   .agg(F.count(F.lit(1)).alias("led_games"), F.count_if(converted).alias("converted"))
                   .withColumn("conversion_share", L.share("converted", "led_games")))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records for every team pair that met in a decided game (team_a < team_b)."""
    g = decided(typed_scores(current_games(
        spark, data_dir, ["home_team_id", "away_team_id", "home_score", "away_score"])))
    a = F.least("home_team_id", "away_team_id")
    b = F.greatest("home_team_id", "away_team_id")
    pairs = g.select(a.alias("team_a"), b.alias("team_b"), "winner_id")
    return (pairs.groupBy("team_a", "team_b")
                 .agg(F.count(F.lit(1)).alias("games"),
                      F.count_if(F.col("winner_id") == F.col("team_a")).alias("a_wins"),
                      F.count_if(F.col("winner_id") == F.col("team_b")).alias("b_wins")))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and rank by wins per season label, from decided games."""
    g = decided(typed_scores(current_games(
        spark, data_dir, ["season", "home_team_id", "away_team_id", "home_score", "away_score"])))
    rows = team_game_rows(g, ["season"])
    table = (rows.groupBy("season", "team_id")
                 .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")))
    ranked = rank_within_groups(table, "season", "wins", ["team_id"], "standing", "__row")
    return ranked.select("season", "team_id", "wins", "losses", "standing")


def _dated_decided_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _dated(typed_scores(current_games(
        spark, data_dir, ["game_date", "season", "home_team_id", "away_team_id",
                          "home_score", "away_score"])))
    g = decided(g.filter(F.col("game_date").isNotNull()))
    return team_game_rows(g, ["game_id", "season", "game_date"])


def team_running_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's wins and losses to date after every decided game of a season."""
    rows = _dated_decided_team_rows(spark, data_dir)
    won = F.col("won").cast("long")
    totals = running_totals(rows, ["team_id", "season"], ["game_date", "game_id"],
                            {"wins_to_date": won, "losses_to_date": F.lit(1) - won})
    return totals.select("team_id", "game_id", "season", "game_date", "wins_to_date",
                         "losses_to_date")


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive wins per team and season (0 if none).

    A run of wins keeps (position in season - wins so far) constant, so runs
    are groups of winning rows sharing that value.
    """
    rows = _dated_decided_team_rows(spark, data_dir)
    totals = running_totals(rows, ["team_id", "season"], ["game_date", "game_id"],
                            {"wins_so_far": F.col("won").cast("long")})
    tagged = totals.withColumn("island", F.col("position_in_group") - F.col("wins_so_far"))
    runs = (tagged.groupBy("team_id", "season", "island")
                  .agg(F.count_if("won").alias("run")))
    return (runs.groupBy("team_id", "season")
                .agg(F.max("run").cast("int").alias("longest_win_streak")))


def winner_score_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided games whose delivered winner is missing or not the higher scorer."""
    g = decided(typed_scores(current_games(
        spark, data_dir, ["home_team_id", "away_team_id", "home_score", "away_score",
                          "winner_team_id"])))
    bad = F.col("winner_team_id").isNull() | (F.col("winner_team_id") != F.col("winner_id"))
    return g.filter(bad).select("game_id", "winner_team_id", F.col("winner_id").alias("expected_winner"))


def implied_season(game_date) -> F.Column:
    """Season label a date falls in: August-December of Y is 'Y-(Y+1)%100', else '(Y-1)-Y%100'."""
    d = F.col(game_date) if isinstance(game_date, str) else game_date
    start = F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(start.cast("string"), F.lit("-"),
                    F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def season_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose season label differs from the season their date falls in."""
    g = current_games(spark, data_dir, ["game_date", "season"])
    g = g.withColumn("game_date", P.strict_date("game_date")).filter(F.col("game_date").isNotNull())
    g = g.withColumn("implied_season", implied_season("game_date"))
    return (g.filter(~F.col("season").eqNullSafe(F.col("implied_season")))
             .select("game_id", "game_date", "season", "implied_season"))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile attendance per year."""
    g = _dated(current_games(spark, data_dir, ["game_date", "attendance"]))
    g = g.filter(F.col("game_year").isNotNull() & F.col("attendance").isNotNull())
    q = F.percentile_approx("attendance", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (g.groupBy("game_year").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
             .select("game_year", "games", F.col("q")[0].alias("p50"),
                     F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_points_quantiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of total points per season label."""
    g = typed_scores(current_games(spark, data_dir, ["season", "home_score", "away_score"]))
    g = g.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    g = g.withColumn("total", F.col("home_score") + F.col("away_score"))
    q = F.percentile_approx("total", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (g.groupBy("season").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
             .select("season", "games", F.col("q")[0].alias("median_total"),
                     F.col("q")[1].alias("p95_total")))


def game_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the winning margin per season label."""
    g = typed_scores(current_games(spark, data_dir, ["season", "home_score", "away_score"]))
    margin = F.abs(F.col("home_score") - F.col("away_score"))
    g = g.filter(margin > 0)  # tied games and those without both scores are not decided
    q = F.percentile_approx(margin, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (g.groupBy("season").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
             .select("season", "games", *(F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"]))))


def sampled_games(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """A reproducible random sample of current games.

    Each game is kept independently with probability ``fraction`` by hashing its
    id with the seed, so the same seed and input give the same sample however
    the rows are partitioned.  The hash depends on the game only, so the sample
    is taken on the raw rows, before the per-game pick shuffles them.
    """
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64(F.col("game_id"), F.lit(seed)), F.lit(buckets)) < F.lit(
        int(fraction * buckets))
    rows = feeds.games(spark, data_dir, ["game_id", "batch_no", "season"]).filter(keep)
    return latest_per_key(rows, "game_id").select("game_id", "season")


def late_arrivals(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Games first delivered more than ``max_days`` after they were played."""
    first = first_per_key(feeds.games(spark, data_dir, ["game_id", "batch_no", "game_date",
                                                        "landed_at"]), "game_id")
    first = first.withColumn("game_date", P.strict_date("game_date")).filter(
        F.col("game_date").isNotNull())
    days = F.datediff(P.utc_date("landed_at"), F.col("game_date"))
    return (first.withColumn("days_late", days)
                 .filter(F.col("days_late") > max_days)
                 .select("game_id", "game_date", F.col("batch_no").alias("first_batch_no"),
                         F.col("landed_at").alias("first_landed"), "days_late"))


def clean_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed game rows without a missing date or score; missing attendance becomes 0."""
    typed = silver.typed_games(feeds.games(spark, data_dir))
    return quality.clean_nulls(typed, ["game_date", "home_score", "away_score"], {"attendance": 0})


# Margin thresholds: a close game is decided by at most 3 points, a blowout by 20 or more.
CLOSE_MARGIN, BLOWOUT_MARGIN = 3, 20


def margin_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season label: decided games, mean winning margin, close games and blowouts."""
    g = decided(typed_scores(current_games(
        spark, data_dir, ["season", "home_team_id", "away_team_id", "home_score", "away_score"])))
    margin = F.abs(F.col("home_score") - F.col("away_score"))
    return (g.groupBy("season")
             .agg(F.count(F.lit(1)).alias("games"), F.avg(margin).alias("avg_margin"),
                  F.count_if(margin <= CLOSE_MARGIN).alias("close_games"),
                  F.count_if(margin >= BLOWOUT_MARGIN).alias("blowouts")))


def arena_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arena, the highest attendance that at least two of its games share: sold-out games report the same figure."""
    counts = (current_games(spark, data_dir, ["arena_id", "attendance"]).filter(F.col("arena_id").isNotNull())
              .groupBy("arena_id", "attendance").agg(F.count(F.lit(1)).alias("n")))
    recurring = F.max(F.when(F.col("attendance").isNotNull() & (F.col("n") > 1), F.struct("attendance", "n")))
    attended = F.sum(F.when(F.col("attendance").isNotNull(), F.col("n")).otherwise(0))
    return (counts.groupBy("arena_id").agg(attended.alias("attended_games"), recurring.alias("full"))
            .select("arena_id", "attended_games", F.col("full.attendance").alias("capacity_estimate"),
                    F.coalesce("full.n", F.lit(0)).cast("long").alias("games_at_capacity")))
