"""Spark ML jobs: held-out quality of the home-win model, stability of the archetypes."""

import math

from courtline.plans import models


def test_home_win_model_beats_constant_on_held_out_season(spark, medium_dir):
    rows = models.home_win_model(spark, medium_dir).collect()
    assert rows, "the last season must have scored games"
    assert len({r.season for r in rows}) == 1
    y = [r.home_win for r in rows]
    p = [r.p_home_win for r in rows]
    base = sum(y) / len(y)
    loss = -sum(t * math.log(q) + (1 - t) * math.log(1 - q) for t, q in zip(y, p)) / len(y)
    const = -sum(t * math.log(base) + (1 - t) * math.log(1 - base) for t in y) / len(y)
    assert loss < const


def test_previous_season_label(spark):
    df = spark.createDataFrame([("2021-22",), ("2000-01",), ("bad",), (None,)], "s string")
    got = [r[0] for r in df.select(models.previous_season("s")).collect()]
    assert got == ["2020-21", "1999-00", None, None]


def test_archetypes_cover_valid_players_and_are_reproducible(spark, small_dir):
    a = {r.player_id: r.archetype for r in models.player_archetypes(spark, small_dir).collect()}
    b = {r.player_id: r.archetype for r in models.player_archetypes(spark, small_dir).collect()}
    assert a == b
    assert set(a.values()) <= {0, 1, 2, 3}
    assert len(a) > 0
