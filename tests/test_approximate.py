"""Approximate and sampling jobs stay within their stated error bounds."""

import math

import duckdb

from courtline.plans import games, players

CURRENT = """(SELECT * FROM read_parquet('{d}/game_feed.parquet')
             QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no DESC) = 1)"""
STRICT_YEAR = """year(CASE WHEN regexp_full_match(trim(game_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN try_strptime(trim(game_date), '%d/%m/%Y') END)"""
SCORE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _rank_ok(values, q, v, tolerance):
    """True if v sits in sorted values within tolerance*n of position ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(p - target) <= tolerance * n for p in positions)


def test_attendance_quantiles_within_rank_error(spark, medium_dir):
    rows = duckdb.sql(f"""SELECT CAST({STRICT_YEAR} AS INTEGER) y, attendance
                          FROM {CURRENT.format(d=medium_dir)}""").fetchall()
    by_year = {}
    for y, a in rows:
        if y is not None and a is not None:
            by_year.setdefault(y, []).append(a)
    got = games.approx_attendance_quantiles(spark, medium_dir).collect()
    assert {r.game_year for r in got} == set(by_year)
    for r in got:
        vals = by_year[r.game_year]
        assert r.games == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, 0.01)


def test_margin_quantiles_within_rank_error(spark, medium_dir):
    margin = f"abs({SCORE.format(c='home_score')} - {SCORE.format(c='away_score')})"
    by_season = {}
    for season, value in duckdb.sql(f"SELECT season, {margin} FROM {CURRENT.format(d=medium_dir)}").fetchall():
        if value:
            by_season.setdefault(season, []).append(value)
    got = games.game_margin_quantiles(spark, medium_dir).collect()
    assert {r.season: r.games for r in got} == {season: len(values) for season, values in by_season.items()}
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_season[r.season], q, v, 0.01)


def test_points_quantiles_within_rank_error(spark, medium_dir):
    rows = duckdb.sql(f"""SELECT season, {SCORE.format(c='home_score')} + {SCORE.format(c='away_score')}
                          FROM {CURRENT.format(d=medium_dir)}""").fetchall()
    by_season = {}
    for s, t in rows:
        if t is not None:
            by_season.setdefault(s, []).append(t)
    got = games.approx_points_quantiles_by_season(spark, medium_dir).collect()
    assert {r.season for r in got} == set(by_season)
    for r in got:
        vals = by_season[r.season]
        assert r.games == len(vals)
        assert _rank_ok(vals, 0.5, r.median_total, 0.01)
        assert _rank_ok(vals, 0.95, r.p95_total, 0.01)


def test_distinct_players_within_five_percent(spark, medium_dir):
    exact = dict(duckdb.sql(f"""SELECT nationality, count(DISTINCT player_id)
                                FROM read_parquet('{medium_dir}/player_feed.parquet')
                                GROUP BY 1""").fetchall())
    got = {r.nationality: r.approx_players
           for r in players.approx_distinct_players_by_nationality(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_sample_is_reproducible_and_sized(spark, medium_dir):
    a = games.sampled_games(spark, medium_dir).collect()
    b = games.sampled_games(spark, medium_dir).collect()
    assert sorted(a) == sorted(b)
    ids = [r.game_id for r in a]
    assert len(ids) == len(set(ids))
    n = duckdb.sql(f"SELECT count(*) FROM {CURRENT.format(d=medium_dir)}").fetchall()[0][0]
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    other = games.sampled_games(spark, medium_dir, seed=7).collect()
    assert sorted(other) != sorted(a)


def test_preview_rows_come_from_silver_games(spark, small_dir):
    preview = games.silver.preview_rows(spark, small_dir, n=7)
    rows = preview.collect()
    whole = {tuple(r) for r in spark.read.table("silver.games").select(*preview.columns).collect()}
    assert len(rows) == 7 and {tuple(r) for r in rows} <= whole
