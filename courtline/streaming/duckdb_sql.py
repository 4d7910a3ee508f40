"""What the streaming and history jobs leave behind, stated as plain SQL for DuckDB.

The SQL sees all loads at once; the jobs see them arrive over time.  Equal
results show that the jobs do not depend on how loads were grouped into
micro-batches.  Views are named after the feed tables.
"""

from __future__ import annotations

from courtline.plans.duckdb_sql import (
    RESULT, SILVER_TEAM_SEASONS, TYPED_GAMES, _int, _strict_date,
)

_TYPED_WITH_MEASURES = f"""
SELECT *, CAST(year(game_date) AS INTEGER) AS game_year, {RESULT} AS game_result,
       CAST(home_score + away_score AS INTEGER) AS total_goals
FROM ({TYPED_GAMES})
"""

DIM_GAMES_HISTORY = f"""
WITH t AS ({_TYPED_WITH_MEASURES}), v AS (
  SELECT * FROM t WHERE game_id IS NOT NULL AND game_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, game_date ORDER BY batch_no DESC) = 1
)
SELECT game_id, game_date, season, home_team_id, away_team_id, home_score, away_score,
       winner_team_id, overtime, attendance, arena_id, region_id, quarter1_home, quarter1_away,
       total_fouls, game_duration_min, game_year, game_result, total_goals,
       batch_no AS load_id, game_date AS valid_from,
       lead(game_date) OVER (PARTITION BY game_id ORDER BY game_date) AS valid_to,
       lead(game_date) OVER (PARTITION BY game_id ORDER BY game_date) IS NULL AS is_current
FROM v
"""

_TS_PAYLOAD = ("team_id, season, wins, losses, win_pct, pts_per_game, opp_pts_per_game, "
               "rebounds_per_game, assists_per_game, steals_per_game, blocks_per_game, fg_pct, "
               "three_pt_pct, ft_pct, playoff_appearance, region_id")

DIM_TEAM_SEASONS_HISTORY = f"""
WITH l AS (
  SELECT DISTINCT ON (stat_id, batch_no) * FROM ({SILVER_TEAM_SEASONS})
), c AS (
  SELECT *, row({_TS_PAYLOAD}) IS DISTINCT FROM
            lag(row({_TS_PAYLOAD})) OVER (PARTITION BY stat_id ORDER BY batch_no) AS opens
  FROM l
), o AS (SELECT * FROM c WHERE opens)
SELECT stat_id, {_TS_PAYLOAD}, batch_no AS valid_from,
       lead(batch_no) OVER (PARTITION BY stat_id ORDER BY batch_no) AS valid_to,
       lead(batch_no) OVER (PARTITION BY stat_id ORDER BY batch_no) IS NULL AS is_current
FROM o
"""

DIM_TEAMS_HISTORY = f"""
WITH s AS (
  SELECT * FROM ({SILVER_TEAM_SEASONS})
  QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY batch_no DESC) = 1
)
SELECT team_id, stat_id, season, wins, losses, win_pct, pts_per_game, opp_pts_per_game,
       rebounds_per_game, assists_per_game, steals_per_game, blocks_per_game, fg_pct,
       three_pt_pct, ft_pct, playoff_appearance, region_id, season AS valid_from,
       lead(season) OVER (PARTITION BY team_id ORDER BY season) AS valid_to,
       lead(season) OVER (PARTITION BY team_id ORDER BY season) IS NULL AS is_current
FROM s
"""

DIM_REGIONS_HISTORY = """
WITH l AS (
  SELECT DISTINCT ON (region_id, batch_no) * FROM region_list
), c AS (
  SELECT *, row(region_name, country, major_city, notes) IS DISTINCT FROM
            lag(row(region_name, country, major_city, notes))
              OVER (PARTITION BY region_id ORDER BY batch_no) AS opens
  FROM l
), o AS (SELECT * FROM c WHERE opens)
SELECT region_id, region_name, country, major_city, notes, batch_no AS valid_from,
       lead(batch_no) OVER (PARTITION BY region_id ORDER BY batch_no) AS valid_to,
       lead(batch_no) OVER (PARTITION BY region_id ORDER BY batch_no) IS NULL AS is_current
FROM o
"""

REGION_HISTORY_AS_OF = f"""
SELECT region_id, region_name, country, major_city, notes, valid_from
FROM ({DIM_REGIONS_HISTORY.strip().rstrip(';')})
WHERE valid_from <= 300 AND (valid_to IS NULL OR valid_to > 300)
"""

HISTORY_INTEGRITY = f"""
SELECT 'dim_games_history' AS history, count(DISTINCT game_id) AS keys, count(*) AS versions,
       CAST(0 AS BIGINT) AS bad_current, CAST(0 AS BIGINT) AS overlaps, CAST(0 AS BIGINT) AS gaps
FROM ({DIM_GAMES_HISTORY})
UNION ALL
SELECT 'dim_team_seasons_history', count(DISTINCT stat_id), count(*), 0, 0, 0
FROM ({DIM_TEAM_SEASONS_HISTORY})
UNION ALL
SELECT 'dim_teams_history', count(DISTINCT team_id), count(*), 0, 0, 0 FROM ({DIM_TEAMS_HISTORY})
UNION ALL
SELECT 'dim_regions_history', count(DISTINCT region_id), count(*), 0, 0, 0
FROM ({DIM_REGIONS_HISTORY})
"""

STREAM_DEDUP_GAMES = """
SELECT * FROM game_feed
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no) = 1
"""

STREAM_GAME_STATE = f"""
SELECT * FROM ({TYPED_GAMES})
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no DESC) = 1
"""

STREAM_LOAD_AUDIT = f"""
WITH f AS (SELECT game_id, min(batch_no) AS first_batch FROM game_feed GROUP BY 1),
     n AS (SELECT first_batch AS batch_no, count(*) AS new_games FROM f GROUP BY 1)
SELECT g.batch_no, count(*) AS rows, count(DISTINCT g.game_id) AS games,
       coalesce(any_value(n.new_games), 0) AS new_games,
       max({_strict_date('g.game_date')}) AS max_game_date
FROM game_feed g LEFT JOIN n USING (batch_no)
GROUP BY g.batch_no
"""

STREAM_RESULTS_BY_SEASON = f"""
WITH f AS (
  SELECT * FROM game_feed
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no) = 1
), t AS (
  SELECT CAST(year({_strict_date('game_date')}) AS INTEGER) AS game_year,
         {_int('home_score')} AS home_score, {_int('away_score')} AS away_score FROM f
)
SELECT game_year, {RESULT} AS game_result, count(*) AS games FROM t GROUP BY 1, 2
"""

STREAM_WEEKLY_ATTENDANCE = f"""
WITH d AS (
  SELECT game_id, batch_no, attendance, {_strict_date('game_date')} AS game_date FROM game_feed
), d2 AS (SELECT * FROM d WHERE game_date IS NOT NULL),
  lm AS (SELECT batch_no, max(game_date) AS load_max FROM d2 GROUP BY 1),
  wm AS (
    SELECT batch_no, max(load_max) OVER (ORDER BY batch_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 28 DAY AS watermark
    FROM lm
  ),
  kept AS (
    SELECT d2.* FROM d2 JOIN wm USING (batch_no)
    WHERE wm.watermark IS NULL OR d2.game_date >= wm.watermark
  ),
  firsts AS (
    SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no) = 1
  )
SELECT CAST(date_trunc('week', game_date) AS DATE) AS week_start, count(*) AS games,
       CAST(coalesce(sum(attendance), 0) AS BIGINT) AS total_attendance
FROM firsts GROUP BY 1
"""

STAGE_SILVER_STREAM = _TYPED_WITH_MEASURES


def _bronze_sql(dataset: str, table: str, columns: list[str]) -> str:
    cols = ",\n       ".join(f"nullif(CAST(d.{c} AS VARCHAR), '') AS {c}" for c in columns)
    return f"""
WITH f AS (SELECT * FROM landed_files WHERE dataset = '{dataset}'),
     r AS (SELECT header FROM f ORDER BY batch_no, file_id LIMIT 1),
     acc AS (SELECT f.file_id, f.batch_no FROM f JOIN r ON f.header = r.header)
SELECT {cols},
       acc.batch_no, acc.file_id, CAST(NULL AS VARCHAR) AS _rescued_data
FROM {table} d JOIN acc USING (file_id)
"""


_GAME_COLS = ["game_id", "game_date", "season", "home_team_id", "away_team_id", "home_score",
              "away_score", "winner_team_id", "overtime", "attendance", "arena_id", "region_id",
              "quarter1_home", "quarter1_away", "total_fouls", "game_duration_min"]
_PLAYER_COLS = ["player_id", "player_name", "position", "team_id", "region_id", "birth_date",
                "height_cm", "weight_kg", "jersey_number", "years_experience", "salary_usd",
                "is_active", "nationality", "draft_year", "draft_round", "college"]
_TEAM_SEASON_COLS = ["stat_id"] + [c.strip() for c in _TS_PAYLOAD.split(",")]
_REGION_COLS = ["region_id", "region_name", "country", "major_city", "notes"]

INGEST_GAMES_BRONZE = _bronze_sql("games", "game_feed", _GAME_COLS)
INGEST_PLAYERS_BRONZE = _bronze_sql("players", "player_feed", _PLAYER_COLS)
INGEST_TEAM_SEASONS_BRONZE = _bronze_sql("team_seasons", "team_season_feed", _TEAM_SEASON_COLS)
INGEST_REGIONS_BRONZE = _bronze_sql("regions", "region_list", _REGION_COLS)
INGEST_RESUME_AFTER_STOP = INGEST_GAMES_BRONZE

# Rows of games files whose header differs from the first one but has each of its columns once, in any case.
RECOVER_REJECTED_FILES = INGEST_GAMES_BRONZE.replace(
    "JOIN r ON f.header = r.header)",
    """JOIN r ON f.header <> r.header
             AND list_sort(list_filter([lower(x) FOR x IN f.header], lambda x: list_contains([lower(y) FOR y IN r.header], x)))
                 = list_sort([lower(y) FOR y IN r.header]))""")

INGEST_ALL_DATASETS = """
WITH r AS (
  SELECT dataset, header AS remembered FROM landed_files
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY batch_no, file_id) = 1
), f AS (
  SELECT l.dataset, l.file_id, l.header = r.remembered AS ok FROM landed_files l JOIN r USING (dataset)
), rows AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM game_feed UNION ALL SELECT file_id FROM player_feed
    UNION ALL SELECT file_id FROM team_season_feed UNION ALL SELECT file_id FROM region_list)
  GROUP BY 1
)
SELECT dataset, count(*) FILTER (WHERE ok) AS files_loaded,
       count(*) FILTER (WHERE NOT ok) AS files_rejected,
       CAST(coalesce(sum(n) FILTER (WHERE ok), 0) AS BIGINT) AS rows_loaded
FROM f LEFT JOIN rows USING (file_id)
GROUP BY dataset
"""
