"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.features`."""

from playlens.plans.inputs_sql import GAMES_CTE, HOLDINGS_CTE, REQUESTS_CTE, trim_sql


def _parse_int_sql(text_expr: str) -> str:
    return f"try_cast(regexp_extract({trim_sql(text_expr)}, '^[0-9]{{1,9}}$') AS INT)"


def _build_term_counts_cte(text_expr: str, source_table: str) -> str:
    return rf"""
counts AS (
    SELECT appid, term, count(*) AS n
    FROM (SELECT appid, unnest(regexp_extract_all({text_expr}, '[\pL\pN_]{{2,}}')) AS term FROM {source_table})
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL)"""


def _build_tfidf_cte(text_expr: str) -> str:
    return f"""{_build_term_counts_cte(text_expr, "playable")},
raw AS (
    SELECT appid, term,
        (1 + ln(n)) * (ln((1 + (SELECT count(*) FROM playable)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS w
    FROM counts),
tfidf AS (SELECT appid, term, w / sum(w) OVER (PARTITION BY appid) AS weight FROM raw)"""


_BASE_COLUMNS = f"""appid, app_type, d.platforms.windows AS windows, d.platforms.mac AS mac, d.platforms.linux AS linux,
    d.is_free AS is_free, {_parse_int_sql("right(d.release_date.date, 4)")} AS release_year,
    {_parse_int_sql("d.required_age")} AS required_age, d.metacritic.score AS review_score,
    d.price_overview.initial AS price, developers[1] AS developer"""

_PLAY_MODE_COLUMNS = """('Single-player' IN categories) IS TRUE AS single_player, ('Co-op' IN categories) IS TRUE AS co_op,
    ('Multi-player' IN categories) IS TRUE AS multi_player, ('MMO' IN categories) IS TRUE AS mmo,
    ('Local Co-op' IN categories) IS TRUE AS local_co_op"""

_NUMERIC_COLUMNS = """windows, mac, linux, is_free, release_year, required_age, review_score, price,
    single_player, co_op, multi_player, mmo, local_co_op"""

_PROFILES_CTE = rf"""{GAMES_CTE},
lenient AS (
    SELECT {_BASE_COLUMNS}, {_PLAY_MODE_COLUMNS}, list_sort(list_distinct(coalesce(nullif(tags, []), genres, []))) AS keywords
    FROM playable),
categorical AS (
    SELECT appid, regexp_replace(app_name, '[^[:ascii:]]', '', 'g') AS ascii_name, app_type,
        d.platforms.windows::INT AS windows, d.platforms.mac::INT AS mac, d.platforms.linux::INT AS linux,
        d.is_free::INT AS is_free, (d.achievements.total != 0)::INT AS has_achievements,
        d.price_overview.initial AS price, right(d.release_date.date, 4) AS year_text,
        developers, publishers, genres, categories, tags
    FROM games),
features AS (
    SELECT * FROM (
        SELECT appid, feature, feature_value
        FROM (SELECT appid, COLUMNS(* EXCLUDE (appid, app_type, developer, keywords))::DOUBLE FROM lenient)
            UNPIVOT (feature_value FOR feature IN ({_NUMERIC_COLUMNS}))
        UNION ALL SELECT appid, 'app_type=' || app_type, 1 FROM lenient
        UNION ALL SELECT appid, 'developer=' || developer, 1 FROM lenient
        UNION ALL SELECT appid, 'keyword=' || unnest(keywords), 1 FROM lenient)
    WHERE feature IS NOT NULL AND feature_value != 0),
indicators AS (
    SELECT * FROM (
        SELECT appid, 'genre=' || unnest(genres) AS feature FROM games
        UNION SELECT appid, 'category=' || unnest(categories) FROM games
        UNION SELECT appid, 'tag=' || unnest(tags) FROM games
        UNION SELECT appid, 'type=' || app_type FROM games)
    WHERE feature IS NOT NULL),
codes AS (
    SELECT appid, dense_rank() OVER (ORDER BY developers NULLS FIRST) - 1 AS developer_code,
        dense_rank() OVER (ORDER BY publishers NULLS FIRST) - 1 AS publisher_code,
        dense_rank() OVER (ORDER BY has_achievements NULLS FIRST) - 1 AS achievements_code,
        dense_rank() OVER (ORDER BY is_free NULLS FIRST) - 1 AS free_code,
        dense_rank() OVER (ORDER BY year_text NULLS FIRST) - 1 AS year_code
    FROM categorical)"""

_FEATURE_INDEX_EXPR = "dense_rank() OVER (ORDER BY feature) - 1 AS feature_index"

STRICT_PROFILES = f"""
WITH {GAMES_CTE}
SELECT * FROM (SELECT {_BASE_COLUMNS}, genres[1] AS genre, {_PLAY_MODE_COLUMNS} FROM games WHERE categories IS NOT NULL)
WHERE COLUMNS(*) IS NOT NULL"""

LENIENT_PROFILES = f"WITH {_PROFILES_CTE} SELECT * FROM lenient"

CATEGORICAL_PROFILES = f"WITH {_PROFILES_CTE} SELECT * FROM categorical"

PROFILE_FEATURES = f"WITH {_PROFILES_CTE} SELECT appid, feature, {_FEATURE_INDEX_EXPR}, feature_value FROM features"

MULTI_HOT_FEATURES = (
    f"WITH {_PROFILES_CTE} SELECT appid, feature, {_FEATURE_INDEX_EXPR} FROM indicators"
)

LABEL_CODES = f"WITH {_PROFILES_CTE} SELECT * FROM codes"

DESCRIPTION_TERM_COUNTS = f"""
WITH {GAMES_CTE}, {_build_term_counts_cte("lower(d.detailed_description)", "games")},
vocabulary AS (
    SELECT term FROM counts GROUP BY term
    HAVING count(*) >= 2 AND count(*) <= 0.95 * (SELECT count(d.detailed_description) FROM games)
    ORDER BY sum(n) DESC, term LIMIT 1000)
SELECT appid, term, (dense_rank() OVER (ORDER BY term) - 1)::INT AS term_index, n AS term_count
FROM counts JOIN vocabulary USING (term)"""

NAME_TFIDF = f"WITH {GAMES_CTE}, {_build_tfidf_cte('app_name')} SELECT * FROM tfidf"

DESCRIPTION_TFIDF = f"WITH {GAMES_CTE}, {_build_tfidf_cte('d.detailed_description')} SELECT * FROM tfidf"

COMBINED_FEATURES = f"""
WITH {_PROFILES_CTE}, {_build_tfidf_cte("app_name")}
SELECT appid, block, feature, dense_rank() OVER (ORDER BY block = 'name', feature) - 1 AS feature_index, feature_value
FROM (SELECT *, 'profile' AS block FROM features UNION ALL SELECT *, 'name' FROM tfidf)"""

CATALOG_LABELS = f"""
WITH {GAMES_CTE}, {HOLDINGS_CTE}, {REQUESTS_CTE}, trusted AS (SELECT * FROM plays ANTI JOIN blocked_apps USING (appid))
SELECT user_id, appid, coalesce(t.minutes, 0) AS minutes, coalesce(ln(t.minutes + 1.01::DOUBLE), 0) AS log_label,
    coalesce(t.minutes > 60, false)::INT AS liked
FROM (SELECT user_id, appid FROM requesters, playable) LEFT JOIN trusted t USING (user_id, appid)"""

FOREST_TRAINING_ROWS = f"""
WITH {_PROFILES_CTE}, {HOLDINGS_CTE}
SELECT user_id, appid, replace(ascii_name, '"', '') AS clean_name, coalesce(windows, 0) AS windows,
    coalesce(mac, 0) AS mac, coalesce(linux, 0) AS linux, coalesce(price, 0) AS price, developer_code, publisher_code,
    achievements_code, free_code, year_code, coalesce(listed, []) AS indicators, ln(minutes) AS label
FROM plays JOIN categorical USING (appid) JOIN codes USING (appid)
    LEFT JOIN (SELECT appid, list(feature ORDER BY feature) AS listed FROM indicators GROUP BY appid) USING (appid)
WHERE app_type IS DISTINCT FROM 'video'"""
