"""DuckDB SQL for the expected output tables of :mod:`playlens.plans.streams` after the streams terminate."""

from playlens.plans.inputs_sql import LEDGER_CTE, LIBRARY_LINES_CTE, trim_sql
from playlens.plans.libraries_sql import GAME_MEAN_PLAYTIME

STREAM_INGEST_LIBRARIES = f"""
WITH {LIBRARY_LINES_CTE} SELECT user_id, line_no, status, game_count, len(entries)::INT AS n_entries FROM oldest"""

STREAM_PENDING_USERS = f"""
WITH {LEDGER_CTE}
SELECT {trim_sql("raw_line")} AS user_id FROM user_id_lines WHERE user_id != ''
EXCEPT SELECT key FROM finished WHERE ledger = 'users'"""

STREAM_GAME_MEANS = GAME_MEAN_PLAYTIME

STREAM_CRAWL_OUTCOMES = f"""
WITH {LIBRARY_LINES_CTE}
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, if(user_id IS NULL, 'rejected', status) AS outcome,
    count(*) AS n_lines, coalesce(sum(game_count) FILTER (user_id IS NOT NULL), 0)::BIGINT AS total_games
FROM lines GROUP BY ALL"""
