"""The jobs' results stated as plain SQL for DuckDB, used to test the Spark jobs.

Each constant computes what the job of the same name returns, over views named
after the feed tables (game_feed, player_feed, team_season_feed, region_list,
landed_files).  They are written for clarity, not speed, and use window
functions and QUALIFY where the Spark jobs use scalable plans.
"""

from __future__ import annotations


def _strict_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END)")


def _int(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END)")


def _decimal(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def _latest(table: str, key: str) -> str:
    return (f"(SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_no DESC) = 1)")


def _failed(c: str, parsed: str) -> str:
    return f"(trim({c}) IS NOT NULL AND trim({c}) <> '' AND {parsed} IS NULL)"


CURRENT_GAMES = _latest("game_feed", "game_id")
CURRENT_PLAYERS = _latest("player_feed", "player_id")
CURRENT_TEAM_SEASONS = _latest("team_season_feed", "stat_id")
LATEST_REGIONS = _latest("region_list", "region_id")

RESULT = ("CASE WHEN home_score > away_score THEN 'Home Win' "
          "WHEN home_score < away_score THEN 'Away Win' ELSE 'Draw' END")

TYPED_GAMES = f"""
SELECT game_id, CAST({_strict_date('game_date')} AS TIMESTAMP) AS game_date, season,
       home_team_id, away_team_id, {_int('home_score')} AS home_score,
       {_int('away_score')} AS away_score, winner_team_id, overtime, attendance, arena_id,
       region_id, quarter1_home, quarter1_away, total_fouls, game_duration_min, batch_no
FROM game_feed
"""

SILVER_GAMES = f"""
WITH m AS (
  SELECT *, CAST(year(game_date) AS INTEGER) AS game_year, {RESULT} AS game_result,
         CAST(home_score + away_score AS INTEGER) AS total_goals
  FROM ({TYPED_GAMES})
)
SELECT *,
  CAST(rank() OVER (PARTITION BY game_year ORDER BY attendance DESC NULLS LAST) AS INTEGER)
    AS rank_flag,
  CAST(row_number() OVER (PARTITION BY game_year
                          ORDER BY attendance DESC NULLS LAST, game_id, batch_no) AS INTEGER)
    AS row_flag
FROM m
"""

SILVER_PLAYERS = f"""
SELECT player_id, player_name, position, team_id, region_id,
       {_strict_date('birth_date')} AS birth_date, height_cm, weight_kg, jersey_number,
       years_experience, salary_usd, is_active, nationality, draft_year, draft_round, college,
       batch_no,
       CASE position WHEN 'PG' THEN 'Point Guard' WHEN 'SG' THEN 'Shooting Guard'
            WHEN 'SF' THEN 'Small Forward' WHEN 'PF' THEN 'Power Forward'
            WHEN 'C' THEN 'Center' END AS player_position,
       CASE WHEN is_active = 0 THEN 'Retired' WHEN is_active >= 1 THEN 'Active' END
         AS player_status
FROM player_feed
"""

_DECIMALS = ["win_pct", "pts_per_game", "opp_pts_per_game", "rebounds_per_game",
             "assists_per_game", "steals_per_game", "blocks_per_game", "fg_pct",
             "three_pt_pct", "ft_pct"]

SILVER_TEAM_SEASONS = f"""
SELECT stat_id, team_id, season, wins, losses,
       {", ".join(f"{_decimal(c)} AS {c}" for c in _DECIMALS)},
       playoff_appearance, region_id, batch_no
FROM team_season_feed
"""

SILVER_REGIONS = """
SELECT region_id, region_name, country, major_city, notes, batch_no FROM region_list
"""

OVERWRITE_KEEP_SCHEMA = SILVER_TEAM_SEASONS

# Values of a dimension row, from a player (a), the team's latest season (team) and the region (reg).
DIM_PLAYER_VALUES = """a.region_id, a.team_id, a.player_id, a.player_name, a.position, a.birth_date,
       a.height_cm, a.weight_kg, a.jersey_number, a.years_experience, a.salary_usd,
       a.is_active, a.nationality, a.draft_year, a.draft_round, a.college,
       a.player_position, a.player_status, a.age,
       CASE WHEN a.age < 25 THEN 'Young' WHEN a.age BETWEEN 25 AND 40 THEN 'Middle'
            ELSE 'Seniors' END AS age_group,
       CASE WHEN a.salary_usd >= 5000000 THEN 'High'
            WHEN a.salary_usd BETWEEN 2000000 AND 4999999 THEN 'Mid' ELSE 'Low' END
         AS player_salary,
       team.season, team.wins, reg.region_name,
       CASE WHEN a.height_cm <> 0
            THEN a.weight_kg / power(a.height_cm / 100.0, 2) END AS BMI_BodyMassIndex"""

DIM_PLAYERS = f"""
WITH p AS (
  SELECT * FROM ({SILVER_PLAYERS})
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY batch_no DESC) = 1
), ts AS (
  SELECT * FROM {CURRENT_TEAM_SEASONS}
), team AS (
  SELECT team_id, season, wins, stat_id FROM ts WHERE team_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY season DESC, stat_id DESC) = 1
), reg AS (
  SELECT region_id, region_name FROM {LATEST_REGIONS}
), a AS (
  SELECT *, CAST(year(DATE '2026-01-01') - year(birth_date) AS INTEGER) AS age FROM p
)
SELECT {DIM_PLAYER_VALUES}
FROM a LEFT JOIN team ON a.team_id = team.team_id
       LEFT JOIN reg ON a.region_id = reg.region_id
"""

_DIM_COLUMNS = ["region_id", "team_id", "player_id", "player_name", "position", "birth_date", "height_cm", "weight_kg",
                "jersey_number", "years_experience", "salary_usd", "is_active", "nationality", "draft_year",
                "draft_round", "college", "player_position", "player_status", "age", "age_group", "player_salary",
                "season", "wins", "region_name", "BMI_BodyMassIndex"]


def _as_of_each_load(rows: str, key: str) -> str:
    """Per load l and key, the key's latest row among the loads up to l."""
    return (f"(SELECT l, r.* FROM loads JOIN ({rows}) r ON r.batch_no <= l "
            f"QUALIFY row_number() OVER (PARTITION BY l, {key} ORDER BY r.batch_no DESC) = 1)")


# The whole dimension after every load, each row compared with the one before.
DIM_PLAYERS_CHANGE_FEED = f"""
WITH loads AS (
  SELECT batch_no AS l FROM player_feed UNION SELECT batch_no FROM team_season_feed UNION SELECT batch_no FROM region_list
), a AS (
  SELECT *, CAST(year(DATE '2026-01-01') - year(birth_date) AS INTEGER) AS age
  FROM {_as_of_each_load(SILVER_PLAYERS, "player_id")}
), team AS (
  SELECT * FROM {_as_of_each_load(SILVER_TEAM_SEASONS, "stat_id")} WHERE team_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l, team_id ORDER BY season DESC, stat_id DESC) = 1
), reg AS (
  SELECT * FROM {_as_of_each_load("SELECT * FROM region_list", "region_id")}
), dim AS (
  SELECT a.l, {DIM_PLAYER_VALUES}
  FROM a LEFT JOIN team ON a.l = team.l AND a.team_id = team.team_id
         LEFT JOIN reg ON a.l = reg.l AND a.region_id = reg.region_id
), steps AS (
  SELECT *, lag(dim) OVER (PARTITION BY player_id ORDER BY l) AS before FROM dim
), compared AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in _DIM_COLUMNS)}],
                        lambda c: c IS NOT NULL) AS differing
  FROM steps
)
SELECT CAST(l AS INTEGER) AS batch_no, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN before IS NULL THEN [] ELSE differing END AS changed_columns, {", ".join(_DIM_COLUMNS)}
FROM compared WHERE before IS NULL OR len(differing) > 0
"""

DIM_PLAYERS_UPSERT = DIM_PLAYERS
DIM_PLAYERS_EXPORT = DIM_PLAYERS

DIM_GAMES_UPSERT = f"""
WITH m AS (
  SELECT *, CAST(year(game_date) AS INTEGER) AS game_year, {RESULT} AS game_result,
         CAST(home_score + away_score AS INTEGER) AS total_goals
  FROM ({TYPED_GAMES})
)
SELECT m.*, f.first_loaded
FROM (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no DESC) = 1) m
JOIN (SELECT game_id, CAST(min(batch_no) AS INTEGER) AS first_loaded FROM game_feed
      GROUP BY game_id) f USING (game_id)
"""

GAME_METRICS = f"""
WITH g AS (
  SELECT CAST(year({_strict_date('game_date')}) AS INTEGER) AS game_year,
         {_int('home_score')} AS home_score, {_int('away_score')} AS away_score, attendance
  FROM {CURRENT_GAMES}
)
SELECT game_year, {RESULT} AS game_result, count(*) AS games,
       CAST(sum(home_score + away_score) AS BIGINT) AS total_points,
       avg(attendance) AS avg_attendance
FROM g GROUP BY 1, 2
"""

ARENA_ATTENDANCE_BY_YEAR = f"""
WITH g AS (
  SELECT arena_id, {_strict_date('game_date')} AS d, attendance FROM {CURRENT_GAMES}
)
SELECT arena_id, CAST(year(d) AS INTEGER) AS game_year, count(*) AS games,
       count(attendance) AS attended_games, avg(attendance) AS avg_attendance,
       max(attendance) AS max_attendance
FROM g WHERE d IS NOT NULL GROUP BY 1, 2
"""

ATTENDANCE_LEADERS = f"""
WITH g AS (
  SELECT game_id, CAST(year({_strict_date('game_date')}) AS INTEGER) AS game_year, attendance
  FROM {CURRENT_GAMES}
), r AS (
  SELECT game_year, game_id, attendance,
         CAST(rank() OVER (PARTITION BY game_year ORDER BY attendance DESC) AS INTEGER) AS rank_flag
  FROM g WHERE game_year IS NOT NULL AND attendance IS NOT NULL
)
SELECT * FROM r WHERE rank_flag <= 3
"""

_DECIDED = f"""
  SELECT game_id, season, home_team_id, away_team_id, winner_team_id,
         {_strict_date('game_date')} AS game_date, quarter1_home, quarter1_away,
         {_int('home_score')} AS home_score, {_int('away_score')} AS away_score
  FROM {CURRENT_GAMES}
"""

HOME_COURT_ADVANTAGE = f"""
WITH g AS ({_DECIDED})
SELECT CAST(year(game_date) AS INTEGER) AS game_year, count(*) AS games,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score > away_score) / count(*) AS home_win_share
FROM g
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
  AND game_date IS NOT NULL
GROUP BY 1
"""

FIRST_QUARTER_LEAD_CONVERSION = f"""
WITH g AS ({_DECIDED})
SELECT CAST(year(game_date) AS INTEGER) AS game_year, count(*) AS led_games,
       count(*) FILTER (WHERE (quarter1_home > quarter1_away) = (home_score > away_score))
         AS converted,
       count(*) FILTER (WHERE (quarter1_home > quarter1_away) = (home_score > away_score))
         / count(*) AS conversion_share
FROM g
WHERE game_date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
  AND home_score <> away_score AND quarter1_home IS NOT NULL AND quarter1_away IS NOT NULL
  AND quarter1_home <> quarter1_away
GROUP BY 1
"""

_TEAM_ROWS = f"""
WITH g AS (
  SELECT *, CASE WHEN home_score > away_score THEN home_team_id ELSE away_team_id END AS winner
  FROM ({_DECIDED})
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
), t AS (
  SELECT home_team_id AS team_id, game_id, season, game_date, winner = home_team_id AS won FROM g
  UNION ALL
  SELECT away_team_id AS team_id, game_id, season, game_date, winner = away_team_id AS won FROM g
)
"""

HEAD_TO_HEAD = f"""
WITH g AS (
  SELECT least(home_team_id, away_team_id) AS team_a,
         greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_score > away_score THEN home_team_id ELSE away_team_id END AS winner
  FROM ({_DECIDED})
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
)
SELECT team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE winner = team_a) AS a_wins,
       count(*) FILTER (WHERE winner = team_b) AS b_wins
FROM g GROUP BY 1, 2
"""

SEASON_STANDINGS = f"""
{_TEAM_ROWS}
, s AS (
  SELECT season, team_id, count(*) FILTER (WHERE won) AS wins,
         count(*) FILTER (WHERE NOT won) AS losses
  FROM t GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY wins DESC) AS INTEGER) AS standing
FROM s
"""

TEAM_RUNNING_RECORD = f"""
{_TEAM_ROWS}
SELECT team_id, game_id, season, game_date,
       CAST(sum(CAST(won AS INTEGER)) OVER w AS BIGINT) AS wins_to_date,
       CAST(sum(CAST(NOT won AS INTEGER)) OVER w AS BIGINT) AS losses_to_date
FROM t WHERE game_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date, game_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WIN_STREAKS = f"""
{_TEAM_ROWS}
, o AS (
  SELECT *, row_number() OVER w
            - sum(CAST(won AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS island
  FROM t WHERE game_date IS NOT NULL
  WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
), runs AS (
  SELECT team_id, season, island, count(*) FILTER (WHERE won) AS run FROM o GROUP BY 1, 2, 3
)
SELECT team_id, season, CAST(max(run) AS INTEGER) AS longest_win_streak FROM runs GROUP BY 1, 2
"""

WINNER_SCORE_MISMATCH = f"""
WITH g AS (
  SELECT game_id, winner_team_id,
         CASE WHEN home_score > away_score THEN home_team_id ELSE away_team_id END
           AS expected_winner
  FROM ({_DECIDED})
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
)
SELECT * FROM g WHERE winner_team_id IS NULL OR winner_team_id <> expected_winner
"""

SEASON_LABEL_MISMATCH = f"""
WITH g AS (
  SELECT game_id, {_strict_date('game_date')} AS game_date, season FROM {CURRENT_GAMES}
), s AS (
  SELECT *, CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END
              AS y
  FROM g WHERE game_date IS NOT NULL
)
SELECT game_id, game_date, season,
       CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS implied_season
FROM s
WHERE season IS DISTINCT FROM
      CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0')
"""

LATE_ARRIVALS = f"""
WITH f AS (
  SELECT * FROM game_feed
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no) = 1
), d AS (
  SELECT game_id, {_strict_date('game_date')} AS game_date, batch_no AS first_batch_no,
         landed_at AS first_landed,
         CAST(date_diff('day', {_strict_date('game_date')},
                        CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
  FROM f
)
SELECT * FROM d WHERE game_date IS NOT NULL AND days_late > 7
"""

CLEAN_NULLS = f"""
SELECT game_id, game_date, season, home_team_id, away_team_id, home_score, away_score,
       winner_team_id, overtime, coalesce(attendance, 0) AS attendance, arena_id, region_id,
       quarter1_home, quarter1_away, total_fouls, game_duration_min, batch_no
FROM ({TYPED_GAMES})
WHERE game_date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
"""

ACTIVE_PLAYERS = f"""
SELECT player_id, player_name, team_id FROM {CURRENT_PLAYERS} WHERE is_active = 1
"""

RAREST_NATIONALITIES = f"""
SELECT nationality, count(*) AS players_count FROM {CURRENT_PLAYERS}
GROUP BY 1 ORDER BY players_count, nationality NULLS FIRST LIMIT 10
"""

RAREST_COLLEGES = f"""
SELECT college, count(*) AS players_count FROM {CURRENT_PLAYERS}
GROUP BY 1 ORDER BY players_count, college NULLS FIRST LIMIT 10
"""

PLAYERS_PER_POSITION = f"""
SELECT CASE position WHEN 'PG' THEN 'Point Guard' WHEN 'SG' THEN 'Shooting Guard'
            WHEN 'SF' THEN 'Small Forward' WHEN 'PF' THEN 'Power Forward'
            WHEN 'C' THEN 'Center' END AS player_position,
       count(*) AS players_per_position
FROM {CURRENT_PLAYERS} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

BMI_OUTLIERS = f"""
WITH b AS (
  SELECT player_id,
         CASE WHEN height_cm <> 0 THEN weight_kg / power(height_cm / 100.0, 2) END AS bmi
  FROM {CURRENT_PLAYERS}
)
SELECT player_id, bmi, CASE WHEN bmi < 18.5 THEN 'under' ELSE 'over' END AS flag
FROM b WHERE bmi < 18.5 OR bmi > 30
"""

SALARY_BY_TEAM = f"""
WITH p AS (
  SELECT team_id, salary_usd,
         CASE WHEN salary_usd >= 5000000 THEN 'High'
              WHEN salary_usd BETWEEN 2000000 AND 4999999 THEN 'Mid' ELSE 'Low' END AS band
  FROM {CURRENT_PLAYERS} WHERE team_id IS NOT NULL
)
SELECT team_id, count(*) AS players, CAST(sum(salary_usd) AS BIGINT) AS total_salary,
       count(*) FILTER (WHERE band = 'High') AS high,
       count(*) FILTER (WHERE band = 'Mid') AS mid,
       count(*) FILTER (WHERE band = 'Low') AS low
FROM p GROUP BY 1
"""

AGE_SALARY_PROFILE = f"""
SELECT age_group, player_salary, count(*) AS players FROM ({DIM_PLAYERS}) GROUP BY 1, 2
"""

SHARED_PLAYER_NAMES = f"""
WITH p AS (
  SELECT player_id, lower(trim(regexp_replace(player_name, '\\s+', ' ', 'g'))) AS name_key
  FROM {CURRENT_PLAYERS}
)
SELECT name_key, count(*) AS players, min(player_id) AS min_player_id
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

PLAYER_REGION_LOOKUP = f"""
SELECT p.player_id, p.region_id, r.region_name
FROM {CURRENT_PLAYERS} p LEFT JOIN {LATEST_REGIONS} r ON p.region_id = r.region_id
"""

PLAYER_TEAM_SEASONS = f"""
SELECT p.player_id, p.team_id, t.stat_id, t.season, t.wins
FROM {CURRENT_PLAYERS} p LEFT JOIN {CURRENT_TEAM_SEASONS} t ON p.team_id = t.team_id
"""

PLAYER_TRANSFERS = """
WITH r AS (
  SELECT DISTINCT player_id, batch_no, team_id FROM player_feed
), l AS (
  SELECT *, lag(team_id) OVER w AS from_team_id, row_number() OVER w AS n
  FROM r WINDOW w AS (PARTITION BY player_id ORDER BY batch_no)
)
SELECT player_id, batch_no, from_team_id, team_id AS to_team_id
FROM l WHERE n > 1 AND team_id IS DISTINCT FROM from_team_id
"""


def _norm(c: str) -> str:
    t = f"regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
    return f"CASE WHEN {t} <> '' THEN {t} END AS {c}"


NORMALIZE_COLUMNS = f"""
SELECT player_id, {_norm('player_name')}, {_norm('position')}, team_id, region_id,
       {_norm('birth_date')}, height_cm, weight_kg, jersey_number, years_experience, salary_usd,
       is_active, {_norm('nationality')}, draft_year, draft_round, {_norm('college')}, batch_no,
       file_id, landed_at
FROM player_feed
"""

TEAM_SEASONS_AS_OF = f"""
SELECT * FROM ({SILVER_TEAM_SEASONS}) WHERE batch_no <= 300
QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY batch_no DESC) = 1
"""

_RESCUE_PARTS = [
    ("games", "game_id", "game_feed", "game_date", _strict_date("game_date")),
    ("games", "game_id", "game_feed", "home_score", _int("home_score")),
    ("games", "game_id", "game_feed", "away_score", _int("away_score")),
    ("players", "player_id", "player_feed", "birth_date", _strict_date("birth_date")),
] + [("team_seasons", "stat_id", "team_season_feed", c, _decimal(c)) for c in _DECIMALS]

RESCUE_VALUES = "\nUNION\n".join(
    f"SELECT '{ds}' AS dataset, {key} AS row_key, batch_no, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS raw_value FROM {tbl} WHERE {_failed(c, parsed)}"
    for ds, key, tbl, c, parsed in _RESCUE_PARTS)


def _any_failed(parts) -> str:
    return " OR ".join(_failed(c, parsed) for _, _, _, c, parsed in parts)


LOAD_AUDIT = f"""
SELECT 'games' AS dataset, batch_no, count(*) AS rows,
       count(*) FILTER (WHERE {_any_failed(_RESCUE_PARTS[:3])}) AS rescued_rows,
       max({_strict_date('game_date')}) AS max_game_date
FROM game_feed GROUP BY batch_no
UNION ALL
SELECT 'players', batch_no, count(*),
       count(*) FILTER (WHERE {_any_failed(_RESCUE_PARTS[3:4])}), CAST(NULL AS DATE)
FROM player_feed GROUP BY batch_no
UNION ALL
SELECT 'team_seasons', batch_no, count(*),
       count(*) FILTER (WHERE {_any_failed(_RESCUE_PARTS[4:])}), CAST(NULL AS DATE)
FROM team_season_feed GROUP BY batch_no
UNION ALL
SELECT 'regions', batch_no, count(*), 0, CAST(NULL AS DATE) FROM region_list GROUP BY batch_no
"""

_GAME_BODY = ("game_id, game_date, season, home_team_id, away_team_id, home_score, away_score, "
              "winner_team_id, overtime, attendance, arena_id, region_id, quarter1_home, "
              "quarter1_away, total_fouls, game_duration_min")

DEDUP_EXACT = f"""
SELECT {_GAME_BODY}, min(batch_no) AS first_batch_no, count(*) AS copies
FROM game_feed GROUP BY ALL
"""

_GAME_FIELDS = [c.strip() for c in _GAME_BODY.split(",")]

GAME_CORRECTIONS = f"""
WITH c AS (
  SELECT {_GAME_BODY}, min(batch_no) AS lo, max(batch_no) AS hi FROM game_feed GROUP BY ALL
), n AS (
  SELECT game_id, count(*) AS payloads, min(lo) AS first_batch_no, max(hi) AS last_batch_no
  FROM c GROUP BY 1 HAVING count(*) >= 2
), f AS (SELECT * FROM game_feed QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no) = 1),
  l AS (SELECT * FROM game_feed QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no DESC) = 1)
SELECT n.game_id, n.payloads, n.first_batch_no, n.last_batch_no,
       list_filter([{", ".join(
           f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _GAME_FIELDS[1:])}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM n JOIN f USING (game_id) JOIN l USING (game_id)
"""

DERIVE_REGIONS = """
WITH g AS (SELECT DISTINCT region_id FROM game_feed WHERE region_id IS NOT NULL),
     t AS (SELECT DISTINCT region_id FROM team_season_feed WHERE region_id IS NOT NULL),
     u AS (SELECT region_id FROM g UNION SELECT region_id FROM t)
SELECT u.region_id,
       u.region_id IN (SELECT region_id FROM g) AS in_games,
       u.region_id IN (SELECT region_id FROM t) AS in_team_seasons,
       u.region_id IN (SELECT region_id FROM region_list) AS listed
FROM u
"""

_ORPHAN_REFS = [
    ("games", "home_team_id", CURRENT_GAMES, "team"),
    ("games", "away_team_id", CURRENT_GAMES, "team"),
    ("games", "winner_team_id", CURRENT_GAMES, "team"),
    ("games", "arena_id", CURRENT_GAMES, "team"),
    ("games", "region_id", CURRENT_GAMES, "region"),
    ("players", "team_id", CURRENT_PLAYERS, "team"),
    ("players", "region_id", CURRENT_PLAYERS, "region"),
    ("team_seasons", "region_id", CURRENT_TEAM_SEASONS, "region"),
]

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, '{col}' AS column_name, count(*) AS orphan_rows, "
    f"count(DISTINCT {col}) AS orphan_ids FROM {cur} c WHERE {col} IS NOT NULL AND {col} NOT IN "
    + ("(SELECT team_id FROM team_season_feed WHERE team_id IS NOT NULL)" if kind == "team"
       else "(SELECT region_id FROM region_list)")
    for src, col, cur, kind in _ORPHAN_REFS)

TEAM_RECORD_RECONCILIATION = f"""
WITH w AS (
  SELECT season, CASE WHEN home_score > away_score THEN home_team_id ELSE away_team_id END AS team_id,
         count(*) AS game_wins
  FROM ({_DECIDED})
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
  GROUP BY 1, 2
)
SELECT t.stat_id, t.team_id, t.season, t.wins AS reported_wins,
       CAST(coalesce(w.game_wins, 0) AS BIGINT) AS game_wins,
       CAST(t.wins - coalesce(w.game_wins, 0) AS BIGINT) AS difference
FROM {CURRENT_TEAM_SEASONS} t LEFT JOIN w ON t.season = w.season AND t.team_id = w.team_id
"""

REGION_SUMMARY = f"""
SELECT r.region_id, r.region_name,
  (SELECT count(DISTINCT team_id) FROM {CURRENT_TEAM_SEASONS} t WHERE t.region_id = r.region_id)
    AS teams,
  (SELECT count(*) FROM {CURRENT_PLAYERS} p WHERE p.region_id = r.region_id) AS players,
  (SELECT count(*) FROM {CURRENT_GAMES} g WHERE g.region_id = r.region_id) AS games,
  (SELECT avg(attendance) FROM {CURRENT_GAMES} g WHERE g.region_id = r.region_id)
    AS avg_attendance
FROM {LATEST_REGIONS} r
"""

SCHEMA_TRACKING = """
WITH f AS (
  SELECT dataset, header AS remembered FROM landed_files
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY batch_no, file_id) = 1
)
SELECT l.file_id, l.dataset, l.batch_no, l.header = f.remembered AS same_columns,
       list_filter(l.header, lambda x: NOT list_contains(f.remembered, x)) AS added_columns,
       list_filter(f.remembered, lambda x: NOT list_contains(l.header, x)) AS missing_columns,
       (l.header <> f.remembered AND list_sort(l.header) = list_sort(f.remembered))
         AS order_changed
FROM landed_files l JOIN f USING (dataset)
"""

TEAM_WIN_PERCENTAGE = f"""
SELECT stat_id, team_id, season,
       CASE WHEN wins + losses <> 0 THEN round(wins / (wins + losses) * 100, 2) END
         AS win_percentage
FROM {CURRENT_TEAM_SEASONS}
ORDER BY win_percentage DESC NULLS LAST
"""


def _accepted_rows(table: str, dataset: str) -> str:
    """Rows of ``table`` that came in files whose header matched the dataset's first file."""
    return f"""(SELECT d.* FROM {table} d JOIN (
      SELECT l.file_id FROM landed_files l JOIN (
        SELECT header FROM landed_files WHERE dataset = '{dataset}'
        ORDER BY batch_no, file_id LIMIT 1) r ON l.header = r.header
      WHERE l.dataset = '{dataset}') a USING (file_id))"""


MEDALLION_END_TO_END = (DIM_PLAYERS
                        .replace("FROM player_feed\n",
                                 f"FROM {_accepted_rows('player_feed', 'players')}\n")
                        .replace("FROM team_season_feed ",
                                 f"FROM {_accepted_rows('team_season_feed', 'team_seasons')} ")
                        .replace("FROM region_list ",
                                 f"FROM {_accepted_rows('region_list', 'regions')} "))


PLAYER_CAREER_STINTS = """
WITH r AS (SELECT DISTINCT player_id, batch_no, team_id FROM player_feed),
c AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR team_id IS DISTINCT FROM lag(team_id) OVER w
                 THEN 1 ELSE 0 END AS changed
  FROM r WINDOW w AS (PARTITION BY player_id ORDER BY batch_no)
), s AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY player_id ORDER BY batch_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
              AS stint
  FROM c
)
SELECT player_id, stint, any_value(team_id) AS team_id, min(batch_no) AS first_batch_no,
       max(batch_no) AS last_batch_no, count(*) AS deliveries
FROM s GROUP BY player_id, stint
"""

MARGIN_BY_SEASON = f"""
WITH g AS ({_DECIDED})
SELECT season, count(*) AS games, avg(abs(home_score - away_score)) AS avg_margin,
       count(*) FILTER (WHERE abs(home_score - away_score) <= 3) AS close_games,
       count(*) FILTER (WHERE abs(home_score - away_score) >= 20) AS blowouts
FROM g
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score
GROUP BY season
"""

SCHEDULE_COMPONENTS = f"""
WITH RECURSIVE e AS (
  SELECT home_team_id AS a, away_team_id AS b FROM {CURRENT_GAMES}
  UNION SELECT away_team_id, home_team_id FROM {CURRENT_GAMES}
), reach(node, label) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, reach.label FROM reach JOIN e ON reach.node = e.a
), c AS (SELECT node AS team_id, min(label) AS component FROM reach GROUP BY 1)
SELECT team_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""

_RECORD_BEFORE = """(
  SELECT struct_pack(season := season, wins := wins) FROM (
    SELECT DISTINCT ON (stat_id) * FROM team_season_feed t
    WHERE t.landed_at < (g.game_date::TIMESTAMP AT TIME ZONE 'UTC') ORDER BY stat_id, batch_no DESC)
  WHERE team_id = g.{side}_team_id ORDER BY season DESC, stat_id DESC LIMIT 1)"""

GAME_FACTS = f"""
WITH g AS (
  SELECT * FROM ({SILVER_GAMES.strip().rstrip(";")})
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_no DESC) = 1
), facts AS (
  SELECT g.*, {_RECORD_BEFORE.format(side="home")} AS home, {_RECORD_BEFORE.format(side="away")} AS away,
    (SELECT region_name FROM region_list r WHERE r.region_id = g.region_id
       AND r.landed_at < (g.game_date::TIMESTAMP AT TIME ZONE 'UTC') ORDER BY batch_no DESC LIMIT 1) AS region_name
  FROM g
)
SELECT game_id, game_date, season, region_id, region_name, home_team_id, away_team_id, home_score, away_score,
  game_result, attendance, home.season AS home_record_season, home.wins AS home_record_wins,
  away.season AS away_record_season, away.wins AS away_record_wins
FROM facts
"""

WIN_DRIVERS = " UNION ALL ".join(f"""
SELECT '{figure}' AS figure, count({figure}) AS team_seasons,
  CASE WHEN min({figure}) < max({figure}) THEN corr({figure}, wins / (wins + losses)) END AS correlation
FROM (SELECT * FROM ({SILVER_TEAM_SEASONS.strip().rstrip(";")})
      QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY batch_no DESC) = 1)
WHERE wins + losses > 0 AND {figure} IS NOT NULL""" for figure in (
    "pts_per_game", "opp_pts_per_game", "rebounds_per_game", "assists_per_game", "steals_per_game",
    "blocks_per_game", "fg_pct", "three_pt_pct", "ft_pct"))

PLAYER_SALARY_HISTORY = """
WITH r AS (SELECT DISTINCT player_id, batch_no, salary_usd FROM player_feed WHERE salary_usd IS NOT NULL),
     l AS (SELECT *, lag(salary_usd) OVER (PARTITION BY player_id ORDER BY batch_no) AS previous_salary FROM r)
SELECT player_id, batch_no, previous_salary, salary_usd AS new_salary, salary_usd - previous_salary AS change_usd
FROM l WHERE salary_usd <> previous_salary
"""

ARENA_CAPACITY_ESTIMATE = f"""
WITH g AS (SELECT arena_id, attendance FROM {_latest("game_feed", "game_id")} WHERE arena_id IS NOT NULL),
     c AS (SELECT arena_id, max(attendance) AS capacity FROM (
             SELECT arena_id, attendance FROM g WHERE attendance IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY 1)
SELECT arena_id, count(attendance) AS attended_games, any_value(capacity) AS capacity_estimate,
       count(*) FILTER (WHERE attendance = capacity) AS games_at_capacity
FROM g LEFT JOIN c USING (arena_id) GROUP BY arena_id
"""

TEAM_SEASON_PAYROLL = f"""
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(season, '[0-9]{{4}}-[0-9]{{2}}')
                 THEN make_timestamp(CAST(left(season, 4) AS BIGINT) + 1, 1, 1, 0, 0, 0) END AS day
  FROM {CURRENT_TEAM_SEASONS}
), known AS (
  SELECT d.day, p.* FROM (SELECT DISTINCT day FROM s) d JOIN player_feed p ON CAST(p.landed_at AS TIMESTAMP) < d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, player_id ORDER BY batch_no DESC) = 1
), roster AS (
  SELECT day, team_id, count(*) AS players, CAST(sum(salary_usd) AS BIGINT) AS payroll
  FROM known WHERE is_active = 1 GROUP BY ALL
)
SELECT stat_id, s.team_id, season, wins, losses,
       CASE WHEN s.day IS NOT NULL THEN coalesce(players, 0) END AS players, payroll
FROM s LEFT JOIN roster r ON s.day = r.day AND s.team_id = r.team_id
"""
