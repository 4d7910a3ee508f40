"""Player profiling over the current state of every player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import labels as L
from courtline.operators import quality
from courtline.operators.latest import as_of_load, latest_per_key
from courtline.plans import gold, silver
from courtline.plans.current import current_players, current_team_seasons
from courtline.sources import feeds

# Body mass index bounds: below is 'under', above is 'over'.
BMI_UNDER, BMI_OVER = 18.5, 30.0


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose latest delivery has is_active exactly 1."""
    p = current_players(spark, data_dir, ["player_name", "team_id", "is_active"])
    return p.filter(F.col("is_active") == 1).select("player_id", "player_name", "team_id")


def _rarest(spark: SparkSession, data_dir: str, column: str, k: int) -> DataFrame:
    p = current_players(spark, data_dir, [column])
    counts = p.groupBy(column).agg(F.count(F.lit(1)).alias("players_count"))
    return counts.orderBy(F.col("players_count").asc(), F.col(column).asc_nulls_first()).limit(k)


def rarest_nationalities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k nationalities (exact text, NULL a group) with the fewest current players."""
    return _rarest(spark, data_dir, "nationality", k)


def rarest_colleges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k colleges (exact text, NULL a group) with the fewest current players."""
    return _rarest(spark, data_dir, "college", k)


def players_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current players per position label (NULL for unmapped codes), NULL label first."""
    p = current_players(spark, data_dir, ["position"])
    return (p.groupBy(L.player_position("position").alias("player_position"))
             .agg(F.count(F.lit(1)).alias("players_per_position"))
             .orderBy(F.col("player_position").asc_nulls_first()))


def bmi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current players with BMI below 18.5 ('under') or above 30 ('over')."""
    p = current_players(spark, data_dir, ["height_cm", "weight_kg"])
    b = p.withColumn("bmi", L.bmi("weight_kg", "height_cm"))
    flag = F.when(F.col("bmi") < BMI_UNDER, "under").when(F.col("bmi") > BMI_OVER, "over")
    return b.withColumn("flag", flag).filter(F.col("flag").isNotNull()).select("player_id", "bmi", "flag")


def salary_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: players, total salary and players per salary band."""
    p = current_players(spark, data_dir, ["team_id", "salary_usd"])
    band = L.salary_band("salary_usd")
    return (p.filter(F.col("team_id").isNotNull())
             .groupBy("team_id")
             .agg(F.count(F.lit(1)).alias("players"),
                  F.sum("salary_usd").cast("long").alias("total_salary"),
                  F.count_if(band == L.SALARY_HIGH).alias("high"),
                  F.count_if(band == L.SALARY_MID).alias("mid"),
                  F.count_if(band == L.SALARY_LOW).alias("low")))


def age_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-count of the player dimension by age group and salary band."""
    dim = gold.dim_players(spark, data_dir)
    return dim.groupBy("age_group", "player_salary").agg(F.count(F.lit(1)).alias("players"))


def name_key(name) -> F.Column:
    """Name folded for comparison: trimmed, inner white space collapsed, lower-cased."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def shared_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (ignoring case and spacing) borne by two or more current players."""
    p = current_players(spark, data_dir, ["player_name"])
    return (p.groupBy(name_key("player_name").alias("name_key"))
             .agg(F.count(F.lit(1)).alias("players"), F.min("player_id").alias("min_player_id"))
             .filter(F.col("players") >= 2))


def player_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current player's region name from that region's latest delivery."""
    p = current_players(spark, data_dir, ["region_id"])
    names = gold.latest_region_names(feeds.regions(spark, data_dir))
    return p.join(names, "region_id", "left").select("player_id", "region_id", "region_name")


def player_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player with every current season of the player's team (or one empty row)."""
    p = current_players(spark, data_dir, ["team_id"])
    t = current_team_seasons(spark, data_dir, ["team_id", "season", "wins"])
    t = t.filter(F.col("team_id").isNotNull())
    return p.join(t.select("team_id", "stat_id", "season", "wins"), "team_id", "left") \
            .select("player_id", "team_id", "stat_id", "season", "wins")


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of team between a player's consecutive deliveries.

    Copies collapse first, so a player's window holds at most one row per load.
    """
    rows = feeds.players(spark, data_dir, ["player_id", "batch_no", "team_id"]).dropDuplicates(
        ["player_id", "batch_no"])
    w = Window.partitionBy("player_id").orderBy("batch_no")
    prev = rows.withColumns({"from_team_id": F.lag("team_id").over(w),
                             "n": F.row_number().over(w)})
    return (prev.filter((F.col("n") > 1) & ~F.col("team_id").eqNullSafe(F.col("from_team_id")))
                .select("player_id", "batch_no", "from_team_id",
                        F.col("team_id").alias("to_team_id")))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player feed rows with string columns trimmed and blank text made NULL."""
    return quality.normalize_text(feeds.players(spark, data_dir))


def approx_distinct_players_by_nationality(spark: SparkSession, data_dir: str,
                                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per delivered nationality over every load (HyperLogLog++)."""
    rows = feeds.players(spark, data_dir, ["nationality", "player_id"])
    return (rows.groupBy("nationality")
                .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_players")))


def team_seasons_as_of(spark: SparkSession, data_dir: str, load: int = 300) -> DataFrame:
    """Every team season as it stood after ``load``: its typed row from the latest load up to it."""
    typed = silver.silver_team_seasons_frame(feeds.team_seasons(spark, data_dir))
    return as_of_load(typed, "stat_id", load)


def player_career_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's stints: consecutive deliveries with the same team (NULL equal to NULL).

    Copies collapse first, so a player's window holds at most one row per load.
    Output: player_id, stint (from 1), team_id, first and last batch_no of the
    stint, and its number of deliveries.
    """
    rows = feeds.players(spark, data_dir, ["player_id", "batch_no", "team_id"]).dropDuplicates(
        ["player_id", "batch_no"])
    w = Window.partitionBy("player_id").orderBy("batch_no")
    prev = F.lag("team_id").over(w)
    first = F.row_number().over(w) == 1
    changed = (first | ~F.col("team_id").eqNullSafe(prev)).cast("int")
    tagged = rows.withColumn("__changed", changed).withColumn(
        "stint", F.sum("__changed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (tagged.groupBy("player_id", "stint")
                  .agg(F.first("team_id").alias("team_id"),
                       F.min("batch_no").alias("first_batch_no"),
                       F.max("batch_no").alias("last_batch_no"),
                       F.count(F.lit(1)).alias("deliveries")))


def player_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a player's salary over the loads, with its size; unknown salaries are passed over."""
    own = Window.partitionBy("player_id").orderBy("batch_no")
    known = (feeds.players(spark, data_dir, ["player_id", "batch_no", "salary_usd"])
             .filter(F.col("salary_usd").isNotNull()).distinct()
             .withColumn("previous_salary", F.lag("salary_usd").over(own)))
    return known.filter(F.col("salary_usd") != F.col("previous_salary")).select(
        "player_id", "batch_no", "previous_salary", F.col("salary_usd").alias("new_salary"),
        (F.col("salary_usd") - F.col("previous_salary")).alias("change_usd"))


def _midnight(season: Column) -> Column:
    """Start (UTC, in microseconds) of 1 January within a season such as 2021-22; null for other labels."""
    year = F.when(season.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.left(season, F.lit(4)).try_cast("int"))
    return F.unix_date(F.make_date(year + 1, F.lit(1), F.lit(1))).cast("long") * 86_400_000_000


def team_season_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team season with the active players the team had on 1 January, as known then, and what they earned.

    There is one such day per season label, so each delivery of a player is
    compared with a short list of days.
    """
    seasons = latest_per_key(feeds.team_seasons(
        spark, data_dir, ["stat_id", "team_id", "season", "wins", "losses", "batch_no"]), "stat_id")
    seasons = seasons.withColumn("day", _midnight(F.col("season")))
    days = [r[0] for r in seasons.select("day").filter(F.col("day").isNotNull()).distinct().collect()]
    rows = feeds.players(spark, data_dir, ["player_id", "batch_no", "team_id", "is_active", "salary_usd", "landed_at"])
    later = F.filter(F.lit(days).cast("array<bigint>"), lambda day: day > F.unix_micros("landed_at"))
    known = latest_per_key(rows.withColumn("day", F.explode(later)).drop("landed_at"), ["player_id", "day"])
    rosters = (known.filter(F.col("is_active") == 1).groupBy("team_id", "day")
               .agg(F.count(F.lit(1)).alias("players"), F.sum("salary_usd").alias("payroll")))
    players = F.when(F.col("day").isNotNull(), F.coalesce("players", F.lit(0)))
    return seasons.join(rosters, ["team_id", "day"], "left").select(
        "stat_id", "team_id", "season", "wins", "losses", players.alias("players"), "payroll")
