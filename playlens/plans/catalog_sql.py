"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.catalog`."""

from playlens.plans.crawl_sql import COLLECT_USER_LIBRARIES
from playlens.plans.inputs_sql import (
    GAMES_CTE,
    LEDGER_CTE,
    NAMES_CTE,
    is_json_object_sql,
    trim_sql,
)

_FETCHES_CTE = rf"""{LEDGER_CTE}, {NAMES_CTE},
pending AS (SELECT * FROM names WHERE appid::VARCHAR NOT IN (SELECT key FROM finished WHERE ledger = 'apps')),
bodies AS (
    SELECT appid, endpoint, body, CASE WHEN {is_json_object_sql("body")} THEN body END AS doc
    FROM app_fetches WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, endpoint ORDER BY fetch_id DESC) = 1),
blocks AS (
    SELECT appid, regexp_extract(body, '(?s)<div(?:\s[^>]*)?\sclass="glance_tags popular_tags"[^>]*>(.*)', 1) AS rest
    FROM bodies WHERE endpoint = 'store'),
tagged AS (
    SELECT appid, [{trim_sql("t")}
        FOR t IN regexp_extract_all(split_part(rest, '</div>', 1), '(?s)<a(?:\s[^>]*)?>(.*?)</a>', 1)] AS tags
    FROM blocks),
answers AS (SELECT appid, json_extract(doc, '$.*')[1] AS entry FROM bodies WHERE endpoint = 'details'),
built AS (
    SELECT appid, app_name, entry ->> '$.data.type' AS app_type, entry ->> '$.data.name' AS store_name,
        entry ->> '$.data.required_age' AS required_age, (entry ->> '$.data.price_overview.initial')::BIGINT AS price,
        coalesce(tags, []) AS tags, coalesce(s.body, '{{}}') AS stats_schema
    FROM pending JOIN answers USING (appid) LEFT JOIN tagged USING (appid)
        LEFT JOIN (SELECT * FROM bodies WHERE endpoint = 'schema') s USING (appid)
    WHERE (entry ->> '$.success') = 'true')"""

APP_NAMES = f"WITH {NAMES_CTE} SELECT * FROM names"

STORE_PAGE_TAGS = f"WITH {_FETCHES_CTE} SELECT * FROM tagged"

INCOMPLETE_FETCHES = f"""
WITH {_FETCHES_CTE},
needed AS (SELECT appid, unnest(['schema', 'details']) AS endpoint FROM pending),
tries AS (SELECT appid, endpoint, count(*) AS n FROM app_fetches GROUP BY ALL)
SELECT appid, endpoint,
    CASE WHEN n IS NULL THEN 'unfetched' WHEN body IS NULL THEN 'failed' WHEN doc IS NULL THEN 'malformed'
        WHEN len(json_keys(doc)) = 0 THEN 'empty' END AS reason,
    coalesce(n, 0) AS attempts
FROM needed LEFT JOIN tries USING (appid, endpoint) LEFT JOIN bodies USING (appid, endpoint)
WHERE reason IS NOT NULL"""

BUILD_GAME_CATALOG = f"WITH {_FETCHES_CTE} SELECT * FROM built"

STORED_PAYLOADS = f"""
WITH {_FETCHES_CTE}
SELECT 'library' AS part, user_id AS record_key, raw_line AS payload
FROM ({COLLECT_USER_LIBRARIES}) JOIN library_lines USING (line_no)
UNION ALL SELECT 'details', appid::VARCHAR, body FROM bodies SEMI JOIN built USING (appid) WHERE endpoint = 'details'
UNION ALL SELECT 'schema', appid::VARCHAR, stats_schema FROM built"""

CLEAN_GAME_CATALOG = f"""
WITH {GAMES_CTE}
SELECT appid, line_no, app_name, tags, success, d.type AS app_type, d.detailed_description AS description, dropped
FROM firsts"""

MERGE_CATALOG = f"""
WITH {_FETCHES_CTE}, {GAMES_CTE}
SELECT appid, app_name, success, d.type AS app_type, tags,
    if(appid IN (SELECT appid FROM built), 'skipped', 'kept') AS outcome
FROM firsts
UNION ALL
SELECT appid, app_name, true, app_type, tags, 'inserted' FROM built ANTI JOIN firsts USING (appid)"""

ITEM_DESCRIPTIONS = f"""
WITH {GAMES_CTE}
SELECT appid, d.name AS store_name, d.detailed_description AS text FROM games WHERE text IS NOT NULL"""

ITEM_GENRES = (
    f"WITH {GAMES_CTE} SELECT appid, coalesce(genres, []) AS genres FROM games"
)

GENRE_DISTRIBUTION = f"""
WITH {GAMES_CTE},
counts AS (SELECT genres[1] AS genre, count(*) AS n FROM games WHERE genre IS NOT NULL AND categories IS NOT NULL
    GROUP BY ALL)
SELECT genre, n AS games, round(n / sum(n) OVER (), 6) AS share,
    round(n / nullif(sum(n - 1) OVER (), 0), 6) AS legacy_share,
    (sum(n) OVER () + (SELECT count(*) FROM firsts WHERE NOT success))::BIGINT AS record_count
FROM counts"""

CATEGORY_DISTRIBUTION = f"""
WITH {GAMES_CTE},
listed AS (SELECT unnest(categories) AS category, (SELECT count(*) FROM games) AS n FROM games WHERE len(genres) > 0)
SELECT category, count(*) AS games, n AS valid_games, round(count(*) / n, 6) AS share
FROM listed GROUP BY category, n"""

ACHIEVEMENT_STATS = f"""
WITH {GAMES_CTE}
SELECT count(*) AS valid_games, count(nullif(d.achievements.total, 0)) AS with_achievements FROM games"""
