"""DuckDB common table expressions (CTEs) for the shared plan inputs, defined over views of the source tables."""


def trim_sql(text_expr: str) -> str:
    return f"trim({text_expr}, ' ' || chr(9) || chr(13) || chr(10))"


def drop_nulls_sql(list_expr: str) -> str:
    return f"list_filter({list_expr}, lambda x: x IS NOT NULL)"


def is_json_object_sql(text_expr: str) -> str:
    return f"CASE WHEN json_valid({text_expr}) THEN json_type({text_expr}) = 'OBJECT' ELSE false END"


def extract_attribute_sql(tag_expr: str, attribute: str) -> str:
    return rf"""regexp_extract_all({tag_expr}, '\s{attribute}="([^"]*)"', 1)[1]"""


LEDGER_CTE = f"finished AS (SELECT DISTINCT ledger, {trim_sql('raw_line')} AS key FROM crawl_ledger WHERE key != '')"

HOLDINGS_CTE = """
holdings AS (
    SELECT user_id, appid, game_name, CASE WHEN playtime_forever > 0 THEN playtime_forever ELSE 0 END AS minutes,
        count(*) OVER (PARTITION BY user_id, appid) AS versions
    FROM playtimes QUALIFY row_number() OVER (PARTITION BY user_id, appid ORDER BY entry_id DESC) = 1),
plays AS (SELECT user_id, appid, minutes FROM holdings WHERE minutes > 0)"""

REQUESTS_CTE = """
requesters AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL),
requested AS (SELECT DISTINCT user_id, appid FROM rec_requests WHERE user_id IS NOT NULL AND appid IS NOT NULL)"""

NAMES_CTE = """
names AS (
    SELECT appid, app_name, count(*) OVER (PARTITION BY appid) AS entries
    FROM app_list QUALIFY row_number() OVER (PARTITION BY appid ORDER BY list_pos DESC) = 1)"""

GAMES_CTE = f"""
firsts AS (
    SELECT *, coalesce(details.success, false) AS success, details.data AS d,
        count(*) OVER (PARTITION BY appid) - 1 AS dropped
    FROM catalog_records QUALIFY row_number() OVER (PARTITION BY appid ORDER BY line_no) = 1),
games AS (
    SELECT appid, app_name, d, d.type AS app_type, {drop_nulls_sql("tags")} AS tags,
        {drop_nulls_sql("d.developers")} AS developers, {drop_nulls_sql("d.publishers")} AS publishers,
        {drop_nulls_sql("list_transform(d.genres, lambda g: g.description)")} AS genres,
        {drop_nulls_sql("list_transform(d.categories, lambda c: c.description)")} AS categories
    FROM firsts WHERE success),
playable AS (
    SELECT * FROM games WHERE coalesce(app_type, '') NOT IN ('demo', 'dlc', 'movie', 'advertising', 'video'))"""

LIBRARY_LINES_CTE = f"""
documents AS (SELECT *, CASE WHEN {is_json_object_sql("raw_line")} THEN raw_line END AS doc FROM library_lines),
lines AS (
    SELECT line_no, fetched_at, raw_line, doc, nullif(json_extract_string(doc, '$.user'), '') AS user_id,
        json_extract_string(doc, '$.ownedGames.response.game_count')::BIGINT AS game_count,
        coalesce(from_json(json_extract(doc, '$.ownedGames.response.games'),
            '[{{"appid": "BIGINT", "name": "VARCHAR", "playtime_forever": "BIGINT"}}]'), []) AS entries,
        CASE WHEN json_extract_string(doc, '$.ownedGames.response') IS NULL THEN 'unreachable'
            WHEN game_count IS NULL THEN 'private' WHEN game_count = 0 THEN 'empty' ELSE 'public' END AS status
    FROM documents),
sound AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS fetches FROM lines WHERE user_id IS NOT NULL),
oldest AS (SELECT * FROM sound QUALIFY line_no = min(line_no) OVER (PARTITION BY user_id)),
newest AS (SELECT * FROM sound QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)),
entries AS (SELECT user_id, line_no, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM sound),
crawled AS (
    SELECT user_id, e.appid AS appid, e.name AS game_name, greatest(e.playtime_forever, 0) AS minutes, line_no
    FROM entries WHERE e.appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, e.appid ORDER BY line_no DESC, place DESC) = 1)"""

MERGED_HOLDINGS_CTE = f"""{HOLDINGS_CTE}, {LIBRARY_LINES_CTE},
merged AS (
    SELECT user_id, appid, c.game_name, c.minutes,
        CASE WHEN h.minutes IS NULL THEN 'inserted'
            WHEN h.minutes != c.minutes OR h.game_name IS DISTINCT FROM c.game_name THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM crawled c LEFT JOIN holdings h USING (user_id, appid)
    UNION ALL
    SELECT user_id, appid, game_name, minutes, 'unchanged' FROM holdings ANTI JOIN crawled USING (user_id, appid))"""
