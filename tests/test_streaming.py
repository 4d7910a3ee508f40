"""Streaming jobs on small made-up deliveries: grouping of loads, reruns and late rows."""

import datetime as dt
import os
import time

import pytest

from pyspark.sql import functions as F
from courtline.session import run_folder
from courtline.sources import feeds
from courtline.streaming import games as G

GAME_SCHEMA = ("game_id long, game_date string, season string, home_team_id long, "
               "away_team_id long, home_score string, away_score string, winner_team_id long, "
               "overtime int, attendance int, arena_id long, region_id long, quarter1_home int, "
               "quarter1_away int, total_fouls int, game_duration_min int, batch_no int, "
               "file_id long, landed_at timestamp")

# Made-up deliveries: game 1 corrected and re-dated late, game 2 sent twice in one
# load, game 3 with a bad date, game 4 delivered long after newer games.
ROWS = [
    (1, "05/01/2021", "2020-21", 10, 20, "100", " 90", 10, 0, 15000, 10, 1, 20, 25, 40, 130, 1),
    (2, "06/01/2021", "2020-21", 20, 30, "99", "99", 30, 0, None, 20, 1, 25, 25, 41, 131, 1),
    (2, "06/01/2021", "2020-21", 20, 30, "99", "99", 30, 0, None, 20, 1, 25, 25, 41, 131, 1),
    (3, "31/02/2021", "2020-21", 30, 10, "1O4", "80", 30, 0, 9000, 30, 2, 22, 20, 42, 129, 2),
    (1, "07/01/2021", "2020-21", 10, 20, "101", "90", 10, 0, 15100, 10, 1, 20, 25, 40, 130, 2),
    (5, "20/03/2021", "2020-21", 20, 10, "88", "95", 10, 1, 18000, 20, 1, 21, 23, 45, 150, 3),
    (4, "01/01/2021", "2020-21", 10, 30, "110", "105", 10, 0, 16000, 10, 1, 30, 22, 39, 128, 4),
    (1, "06/01/2021", "2020-21", 10, 20, "101", "90", 10, 0, 15100, 10, 1, 20, 25, 40, 130, 4),
    (5, "20/03/2021", "2020-21", 20, 10, "88", "95", 10, 1, 18000, 20, 1, 21, 23, 45, 150, 4),
]


def deliveries(spark, loads):
    """A delivery folder with one batch_no=<n> subfolder per load, oldest modified first."""
    folder = os.path.join(run_folder(spark, "deliveries"), "games")
    add_loads(spark, folder, loads)
    return folder


def add_loads(spark, folder, loads):
    rows = [r[:16] + (r[16], 900 + r[16], dt.datetime(2021, 1, 1)) for r in ROWS if r[16] in loads]
    df = spark.createDataFrame(rows, GAME_SCHEMA)
    df.repartition("batch_no").write.mode("append").partitionBy("batch_no").parquet(folder)
    for d in os.listdir(folder):
        if d.startswith("batch_no="):
            stamp = time.time() - 10_000 + 10 * int(d.split("=")[1])
            for f in os.listdir(os.path.join(folder, d)):
                os.utime(os.path.join(folder, d, f), (stamp, stamp))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_weekly_attendance_drops_late_rows(spark):
    weeks = {str(r.week_start): (r.games, r.total_attendance) for r in
             G.weekly_attendance(spark, deliveries(spark, {1, 2, 3, 4}),
                                 run_folder(spark, "weeks")).collect()}
    # Game 4 (dated 1 January) arrives after a game dated 20 March: more than 28 days late.
    assert weeks == {"2021-01-04": (2, 15000), "2021-03-15": (1, 18000)}


def season_deliveries(spark, loads):
    """Made-up team seasons: load -> rows (stat_id, team_id, season, wins)."""
    folder = os.path.join(run_folder(spark, "deliveries"), "seasons")
    decimals = {name: "1.5" for name in feeds.TEAM_SEASON_DECIMALS}
    schema = ", ".join(f"{c} {'string' if c in decimals or c == 'season' else feeds.COLUMN_TYPES['team_seasons'][c]}"
                       for c in feeds.TEAM_SEASON_COLUMNS) + ", batch_no int"
    for load, rows in loads.items():
        full = [{**decimals, "stat_id": stat, "team_id": team, "season": season, "wins": wins, "losses": 82 - wins,
                 "playoff_appearance": 0, "region_id": 1, "batch_no": load} for stat, team, season, wins in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").partitionBy("batch_no").parquet(folder)
        path = os.path.join(folder, f"batch_no={load}")
        for file in os.listdir(path):
            os.utime(os.path.join(path, file), (time.time() - 10_000 + 10 * load,) * 2)
    return folder


def test_a_changed_key_reads_one_partition(spark):
    from courtline.streaming.segments import SegmentedTable
    table = SegmentedTable(spark, run_folder(spark, "keyed"), ["k"])
    table.write(spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")), 0)
    one = table.rows(touched=spark.createDataFrame([(7,)], "k long"))
    assert [tuple(r) for r in one.collect()] == [(7, "old")]
    files = one.inputFiles()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert len(files) == table.buckets and "PartitionFilters: [(__bucket" in plan.replace("isnotnull(__bucket#", "(__bucket#")
    table.write(table.rows().limit(0), 1, touched=spark.createDataFrame([(7,), (None,)], "k long"))
    assert table.rows().count() == 999


def test_stored_rows_stay_in_place_when_few_touched_keys_are_known(spark):
    from courtline.streaming.segments import SegmentedTable
    table = SegmentedTable(spark, run_folder(spark, "keyed"), ["k"])
    table.write(spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")), 0)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as if the touched keys were many
    try:
        known = table.rows(touched=spark.range(990, 5000).withColumnRenamed("id", "k"))
        plan = known._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.k for r in known.collect()) == list(range(990, 1000))
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_segment_snapshots_do_not_change_reads(spark):
    from courtline.streaming.segments import SegmentedTable
    plain = SegmentedTable(spark, run_folder(spark, "plain"), ["k"], compact_every=0)
    packed = SegmentedTable(spark, run_folder(spark, "packed"), ["k"], compact_every=2)
    for seg in range(5):
        rows = spark.createDataFrame([(seg % 3, f"v{seg}"), (10 + seg, "x")], "k long, v string")
        plain.write(rows, seg)
        packed.write(rows, seg)
    for before in (None, 1, 2, 3, 4, 5):
        a, b = plain.rows(before), packed.rows(before)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_a_load_split_over_micro_batches_counts_the_same(spark):
    folder = os.path.join(run_folder(spark, "deliveries"), "games")
    load_one = [r[:16] + (r[16], 901, dt.datetime(2021, 1, 1)) for r in ROWS if r[16] == 1]
    # Load 1 arrives as two files: game 1 in one, both copies of game 2 in the other.
    for game in (1, 2):
        part = spark.createDataFrame([r for r in load_one if r[0] == game], GAME_SCHEMA)
        part.coalesce(1).write.mode("append").partitionBy("batch_no").parquet(folder)
    add_loads(spark, folder, {2, 3, 4})
    whole = deliveries(spark, {1, 2, 3, 4})
    for job in (G.weekly_attendance, G.load_audit, G.results_by_season, G.dedup_games):
        split = rows_of(job(spark, folder, run_folder(spark, "split"), files_per_trigger=1))
        once = rows_of(job(spark, whole, run_folder(spark, "once"), files_per_trigger=64))
        assert split == once, job.__name__
