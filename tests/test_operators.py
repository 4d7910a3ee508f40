"""Operators on small made-up rows, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.functions import labels as L
from courtline.functions import parsing as P
from courtline.operators import graph, tables
from courtline.operators.latest import first_per_key, latest_per_key
from courtline.session import run_folder


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strict_dates(spark):
    df = spark.createDataFrame([("25/03/2011",), ("01/02/2012",), ("31/02/2011",), (None,),
                                ("2019-11-05",), ("12/31/2018",), ("1/2/2012",), (" 05/06/2020 ",),
                                ("",)], "t string")
    assert col_values(df, P.strict_date("t")) == [
        dt.date(2011, 3, 25), dt.date(2012, 2, 1), None, None, None, None, None,
        dt.date(2020, 6, 5), None]


def test_trimmed_integers_and_decimals(spark):
    df = spark.createDataFrame([(" 104",), ("98 ",), ("1O4",), ("--",), ("n/a",), ("",), (None,),
                                ("-7",), ("1.5",)], "t string")
    assert col_values(df, P.trimmed_int("t")) == [104, 98, None, None, None, None, None, -7, None]
    dec = spark.createDataFrame([("]74",), ("110.5",), ("#VALUE!",), ("1O3.2",), ("112",), ("-0.5",),
                                 ("",), (None,)], "t string")
    assert col_values(dec, P.decimal_number("t")) == [None, 110.5, None, None, 112.0, -0.5, None, None]
    assert col_values(dec, P.fails_decimal("t")) == [True, False, True, True, False, False, False, False]


def test_game_result_and_labels(spark):
    df = spark.createDataFrame([(95, 104), (104, 95), (99, 99), (None, 90)], "h int, a int")
    assert col_values(df, L.game_result("h", "a")) == ["Away Win", "Home Win", "Draw", "Draw"]
    pos = spark.createDataFrame([("PG",), ("pg",), ("XX",), (None,), (" C",), ("C",)], "p string")
    assert col_values(pos, L.player_position("p")) == ["Point Guard", None, None, None, None, "Center"]
    act = spark.createDataFrame([(0,), (1,), (2,), (-1,), (None,)], "a int")
    assert col_values(act, L.player_status("a")) == ["Retired", "Active", "Active", None, None]


def test_bands_bmi_and_percentages(spark):
    ages = spark.createDataFrame([(24,), (25,), (40,), (41,), (None,)], "a int")
    assert col_values(ages, L.age_group("a")) == ["Young", "Middle", "Middle", "Seniors", "Seniors"]
    pay = spark.createDataFrame([(1999999,), (2000000,), (4999999,), (5000000,), (None,)], "s long")
    assert col_values(pay, L.salary_band("s")) == ["Low", "Mid", "Mid", "High", "Low"]
    born = spark.createDataFrame([(dt.date(2000, 12, 31),)], "b date")
    assert col_values(born, L.age_years("b", "2026-01-01")) == [26]
    body = spark.createDataFrame([(80, 200), (80, 0), (None, 180)], "w int, h int")
    assert col_values(body, L.bmi("w", "h")) == [20.0, None, None]


def test_values_with_a_final_line_break_do_not_parse(spark):
    text = spark.createDataFrame([("104\n",), (" 104 ",)], "t string")
    assert col_values(text, P.trimmed_int("t")) == [None, 104]


def test_long_chains_form_one_component(spark):
    chain = spark.range(1500).select((F.col("id") + 1).alias("src"), F.col("id").alias("dst"))
    found = graph.connected_components(spark.range(1501).select(F.col("id").alias("node")), chain)
    assert found.filter("component != 0").count() == 0


def test_scores_that_do_not_settle_raise(spark):
    nodes = spark.range(3).select(F.col("id").alias("node"))
    edges = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 2.0), (0, 2, 1.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError, match="not settled"):
        graph.pagerank(nodes, edges, max_iter=2)


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 3, "c"), (2, 2, None), (2, 5, "z")],
                               "k long, batch_no int, v string")
    assert sorted(map(tuple, latest_per_key(df, "k").collect())) == [(1, 3, "c"), (2, 5, "z")]
    assert sorted(map(tuple, first_per_key(df, "k").collect())) == [(1, 1, "a"), (2, 2, None)]


def test_keep_schema_rejects_changes_and_keeps_old_rows(spark):
    root = run_folder(spark, "test_keep") + "/t"
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    tables.publish_keep_schema(df, "silver.test_keep", root)
    for bad in (df.withColumn("x", F.lit(1)), df.withColumn("k", F.col("k").cast("int"))):
        with pytest.raises(tables.SchemaMismatchError):
            tables.publish_keep_schema(bad, "silver.test_keep", root)
    assert [tuple(r) for r in spark.read.table("silver.test_keep").collect()] == [(1, "a")]


def test_scale_settings_follow_input_size():
    from courtline.session import scale_settings
    small = scale_settings(10 << 20)
    big = scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
