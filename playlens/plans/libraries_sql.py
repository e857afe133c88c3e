"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.libraries`."""

from playlens.plans.inputs_sql import (
    GAMES_CTE,
    HOLDINGS_CTE,
    LIBRARY_LINES_CTE,
    MERGED_HOLDINGS_CTE,
    trim_sql,
)

VALIDATE_LIBRARY_LINES = f"""
WITH {LIBRARY_LINES_CTE}
SELECT line_no,
    CASE WHEN coalesce({trim_sql("raw_line")}, '') = '' THEN 'blank' WHEN doc IS NULL THEN 'malformed'
        WHEN user_id IS NULL THEN 'no_user' WHEN len([e FOR e IN entries IF e.appid IS NULL]) > 0 THEN 'no_appid'
        WHEN game_count != len(entries) THEN 'count_mismatch' END AS problem,
    user_id, user_id IS NULL AS rejected
FROM lines WHERE problem IS NOT NULL"""

LOAD_LIBRARIES = f"WITH {LIBRARY_LINES_CTE} SELECT * FROM crawled"

USER_STATUS = f"WITH {LIBRARY_LINES_CTE} SELECT user_id, status, game_count, line_no, fetches FROM newest"

USER_LIBRARIES = f"""
WITH {LIBRARY_LINES_CTE},
played AS (
    SELECT line_no, list(appid ORDER BY appid) AS appids, list(minutes ORDER BY appid) AS minutes, count(*) AS n
    FROM crawled WHERE minutes > 0 GROUP BY line_no)
SELECT user_id, coalesce(appids, []) AS appids, coalesce(minutes, []) AS minutes, coalesce(n, 0)::INT AS n_played
FROM newest LEFT JOIN played USING (line_no)"""

FIRST_PUBLIC_USERS = f"""
WITH {LIBRARY_LINES_CTE}
SELECT user_id, (row_number() OVER (ORDER BY user_id))::INT AS user_no, game_count
FROM newest WHERE game_count IS NOT NULL QUALIFY user_no <= 1000"""

USER_USAGE_REPORT = f"""
WITH {LIBRARY_LINES_CTE},
totals AS (
    SELECT count(*) AS users, coalesce(sum(game_count), 0)::BIGINT AS games,
        coalesce(sum(list_sum([e.playtime_forever FOR e IN entries IF e.playtime_forever > 0]))
            FILTER (game_count != 0), 0)::BIGINT AS minutes
    FROM newest WHERE game_count IS NOT NULL)
SELECT users AS public_users, games AS total_games, games / nullif(users, 0) AS mean_games,
    minutes AS total_minutes, minutes / nullif(users, 0) AS mean_minutes,
    floor(mean_minutes / 60)::BIGINT AS mean_hours, (floor(mean_minutes) % 60)::INT AS rest_minutes
FROM totals"""

CURRENT_PLAYTIMES = f"""
WITH {HOLDINGS_CTE} SELECT user_id, appid, game_name, minutes, minutes > 0 AS played, versions FROM holdings"""

UPSERT_PLAYTIMES = f"WITH {MERGED_HOLDINGS_CTE} SELECT * FROM merged"

GAME_MEAN_PLAYTIME = f"""
WITH {HOLDINGS_CTE}
SELECT appid, count(*) AS owners, count(nullif(minutes, 0)) AS players, sum(minutes)::BIGINT AS total_minutes,
    avg(nullif(minutes, 0)) AS mean_played, avg(minutes) AS mean_owned
FROM holdings GROUP BY appid HAVING players > 0"""

GENRE_PLAYTIME = f"""
WITH {HOLDINGS_CTE}, {GAMES_CTE}
SELECT genre, count(*) AS ownerships, sum(minutes)::BIGINT AS total_minutes, avg(minutes) AS mean_minutes
FROM holdings JOIN (SELECT appid, unnest(genres) AS genre FROM games) USING (appid) GROUP BY genre"""

CATALOG_COVERAGE = f"""
WITH {HOLDINGS_CTE}, {GAMES_CTE}
SELECT appid, count(*) AS players, sum(minutes)::BIGINT AS total_minutes,
    CASE WHEN success THEN 'valid' WHEN NOT success THEN 'failed' ELSE 'absent' END AS coverage
FROM plays LEFT JOIN firsts USING (appid) GROUP BY appid, success"""

SPLIT_EVERY_NTH = f"""
WITH {HOLDINGS_CTE}
SELECT *, row_no % 100 = 0 AS is_test
FROM (SELECT *, row_number() OVER (ORDER BY appid, user_id) - 1 AS row_no FROM plays)"""
