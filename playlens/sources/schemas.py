"""Explicit schemas. Schema inference would require an extra scan and create a field for every app ID."""

OWNED_GAMES_TYPE = """STRUCT<response STRUCT<
    game_count BIGINT,
    games ARRAY<STRUCT<appid BIGINT, name STRING, playtime_forever BIGINT>>>>"""

LIBRARY_SCHEMA = f"user STRING, ownedGames {OWNED_GAMES_TYPE}"

DETAILS_TYPE = """STRUCT<success BOOLEAN, data STRUCT<
    type STRING,
    name STRING,
    detailed_description STRING,
    is_free BOOLEAN,
    required_age STRING,
    developers ARRAY<STRING>,
    publishers ARRAY<STRING>,
    platforms STRUCT<windows BOOLEAN, mac BOOLEAN, linux BOOLEAN>,
    price_overview STRUCT<initial BIGINT>,
    metacritic STRUCT<score BIGINT>,
    achievements STRUCT<total BIGINT>,
    release_date STRUCT<date STRING>,
    genres ARRAY<STRUCT<description STRING>>,
    categories ARRAY<STRUCT<description STRING>>>>"""

CATALOG_DOCUMENT_SCHEMA = f"appid BIGINT, name STRING, schema STRING, details MAP<STRING, {DETAILS_TYPE}>, tags ARRAY<STRING>"

# Stored records preserve the full raw API response verbatim alongside the parsed fields.
STORED_LIBRARY_SCHEMA = f"{LIBRARY_SCHEMA}, line_no BIGINT, raw_line STRING"
STORED_DOCUMENT_SCHEMA = f"{CATALOG_DOCUMENT_SCHEMA}, raw_details STRING"

APP_LIST_DOCUMENT_SCHEMA = (
    "applist STRUCT<apps STRUCT<app ARRAY<STRUCT<appid BIGINT, name STRING>>>>"
)

FRIEND_LIST_SCHEMA = "friendslist STRUCT<friends ARRAY<STRUCT<accountid STRING>>>"

TABLE_SCHEMAS = {
    "playtimes": "entry_id BIGINT, user_id STRING, appid BIGINT, game_name STRING, playtime_forever BIGINT",
    "library_lines": "line_no BIGINT, fetched_at TIMESTAMP, raw_line STRING",
    "catalog_records": (
        f"line_no BIGINT, appid BIGINT, app_name STRING, stats_schema STRING, tags ARRAY<STRING>, details {DETAILS_TYPE}"
    ),
    "app_list": "list_pos BIGINT, appid BIGINT, app_name STRING",
    "app_fetches": "fetch_id BIGINT, appid BIGINT, endpoint STRING, body STRING",
    "community_pages": "fetch_id BIGINT, url STRING, page_kind STRING, html STRING",
    "user_id_lines": "raw_line STRING",
    "crawl_ledger": "ledger STRING, raw_line STRING",
    "friend_lists": "fetch_id BIGINT, user_id STRING, body STRING",
    "rec_requests": "user_id STRING, appid BIGINT",
    "blocked_apps": "appid BIGINT",
    "stop_words": "word STRING",
}
