"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.crawl`."""

from playlens.plans.inputs_sql import (
    LEDGER_CTE,
    LIBRARY_LINES_CTE,
    REQUESTS_CTE,
    extract_attribute_sql,
    is_json_object_sql,
    trim_sql,
)

_ANCHOR_TAGS_TEMPLATE = r"regexp_extract_all({}, '<a\s[^>]*>')"

_PAGES_CTE = rf"""{LEDGER_CTE},
saved AS (
    SELECT * FROM community_pages WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_kind, url ORDER BY fetch_id DESC) = 1),
group_rows AS (
    SELECT url, split_part(unnest(parts), '</div>', 1) AS markup, generate_subscripts(parts, 1) AS row_no
    FROM (SELECT url, regexp_split_to_array(html, '<div(\s[^>]*)?\sclass="memberRow"[^>]*>')[2:] AS parts
        FROM saved WHERE page_kind = 'group_list')),
listed AS (
    SELECT url AS list_url, row_no::INT AS row_no,
        [{extract_attribute_sql("a", "href")} FOR a IN {_ANCHOR_TAGS_TEMPLATE.format("markup")}
            IF {extract_attribute_sql("a", "class")} = 'linkStandard' AND {extract_attribute_sql("a", "href")} IS NOT NULL][1] AS group_url
    FROM group_rows WHERE group_url IS NOT NULL),
anchors AS (
    SELECT page_kind, url, place, {extract_attribute_sql("tag", "href")} AS href, {extract_attribute_sql("tag", "class")} AS class
    FROM (SELECT page_kind, url, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
        FROM (SELECT *, {_ANCHOR_TAGS_TEMPLATE.format("html")} AS tags FROM saved))),
pagers AS (
    SELECT url, CASE WHEN contains(href, '?p=') THEN href[instr(href, '?p=') + 3:] END AS n
    FROM anchors WHERE page_kind = 'group' AND class = 'pagelink' QUALIFY place = max(place) OVER (PARTITION BY url)),
frontier AS (
    SELECT url AS group_url, page_no, url || '?p=' || page_no AS page_url,
        page_url IN (SELECT key FROM finished WHERE ledger = 'pages') AS done
    FROM (SELECT url, unnest(range(n::INT))::INT AS page_no FROM pagers WHERE regexp_full_match(n, '[0-9]{{1,9}}'))),
links AS (
    SELECT url AS page_url, (row_number() OVER (PARTITION BY url ORDER BY place))::INT AS link_no, href,
        if(split_part(href, '/', 4) = 'id', 'vanity', 'numeric') AS link_kind,
        if(link_kind = 'numeric', split_part(href, '/', 5), NULL) AS user_id
    FROM anchors WHERE page_kind = 'members' AND regexp_matches(href, '^http://community\.example/(id|profiles)/')),
profiles AS (
    SELECT url, regexp_extract(html, '<accountID64>([0-9]+)', 1) AS user_id FROM saved WHERE page_kind = 'profile'),
harvest AS (
    SELECT page_url, link_no, href, coalesce(l.user_id, p.user_id, '') AS user_id
    FROM links l LEFT JOIN profiles p ON p.url = href || '?xml=1'
    WHERE page_url IN (SELECT page_url FROM frontier SEMI JOIN listed USING (group_url) WHERE NOT done))"""

_USER_IDS_CTE = f"ids AS (SELECT {trim_sql('raw_line')} AS user_id FROM user_id_lines WHERE user_id != '')"

_UNFINISHED_USERS_CTE = """
unfinished AS (
    SELECT user_id, line_no, game_count, status FROM oldest
    WHERE user_id NOT IN (SELECT key FROM finished WHERE ledger = 'users'))"""

_EDGES_CTE = f"""
edges AS (
    SELECT DISTINCT * FROM (
        SELECT user_id, unnest(json_extract_string(doc, '$.friendslist.friends[*].accountid')) AS friend_id
        FROM (SELECT user_id, CASE WHEN {is_json_object_sql("body")} THEN body END AS doc FROM friend_lists))
    WHERE friend_id != '')"""

GROUP_URLS = f"WITH {_PAGES_CTE} SELECT * FROM listed"

GROUP_PAGE_FRONTIER = f"WITH {_PAGES_CTE} SELECT * FROM frontier"

MEMBER_LINKS = f"WITH {_PAGES_CTE} SELECT * FROM links"

PROFILE_IDS = f"WITH {_PAGES_CTE} SELECT * FROM profiles"

HARVEST_MEMBER_IDS = f"WITH {_PAGES_CTE} SELECT * FROM harvest"

COLLECT_USER_LIBRARIES = f"""
WITH {LEDGER_CTE}, {LIBRARY_LINES_CTE}, {_USER_IDS_CTE}, {_UNFINISHED_USERS_CTE}
SELECT * FROM unfinished SEMI JOIN ids USING (user_id)"""

COLLECT_FROM_PAGES = f"""
WITH {_PAGES_CTE}, {LIBRARY_LINES_CTE}, {_USER_IDS_CTE}, {_UNFINISHED_USERS_CTE}
SELECT * EXCLUDE (in_list, on_pages), if(in_list AND on_pages, 'both', if(in_list, 'list', 'pages')) AS found_in
FROM (
    SELECT *, user_id IN (SELECT user_id FROM ids) AS in_list,
        user_id IN (SELECT {trim_sql("user_id")} FROM harvest) AS on_pages
    FROM unfinished)
WHERE in_list OR on_pages"""

PENDING_CRAWL_KEYS = f"""
WITH {LEDGER_CTE}, {_USER_IDS_CTE},
wanted AS (SELECT 'users' AS ledger, user_id AS key FROM ids UNION ALL SELECT 'apps', appid::VARCHAR FROM app_list)
SELECT ledger, key AS pending_key, count(*) AS mentions FROM wanted ANTI JOIN finished USING (ledger, key)
GROUP BY ALL"""

FRIEND_EDGES = f"WITH {_EDGES_CTE} SELECT * FROM edges"

REACHABLE_USERS = f"""
WITH RECURSIVE {_EDGES_CTE}, {REQUESTS_CTE},
reached (user_id, depth) USING KEY (user_id) AS (
    SELECT user_id, 0 FROM requesters
    UNION ALL
    SELECT DISTINCT friend_id, depth + 1 FROM reached JOIN edges USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached))
SELECT * FROM reached"""
