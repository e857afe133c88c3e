"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.clusters` that do not require a fitted model."""

from playlens.plans.inputs_sql import GAMES_CTE, HOLDINGS_CTE

GENRE_COHESION = f"""
WITH {GAMES_CTE}, {HOLDINGS_CTE},
grouped AS (SELECT appid, genres[1] AS genre FROM games WHERE genre IS NOT NULL),
scores AS (
    SELECT appid, avg(n) AS score
    FROM (SELECT appid, count(*) OVER (PARTITION BY user_id, genre) AS n FROM plays JOIN grouped USING (appid))
    GROUP BY appid)
SELECT genre, count(*) AS games, count(score) AS played_games, avg(coalesce(score, 0)) AS cohesion
FROM grouped LEFT JOIN scores USING (appid) GROUP BY genre"""
