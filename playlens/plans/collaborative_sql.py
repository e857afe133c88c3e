"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.collaborative`, using the dense formulas directly."""

from playlens.plans.inputs_sql import MERGED_HOLDINGS_CTE, NAMES_CTE, REQUESTS_CTE
from playlens.plans.ratings_sql import (
    RATINGS_CTE,
    bucketize_rating_sql,
    build_ratings_cte,
)


def _build_predictions_cte(train_sql: str, pairs_sql: str) -> str:
    """Build CTEs that predict ratings for ``pairs_sql`` from ``train_sql`` rows (``user_id``, ``appid``, ``r``)."""
    return f"""
known AS MATERIALIZED ({train_sql}),
pairs AS MATERIALIZED ({pairs_sql}),
per_user AS (SELECT user_id, avg(r) AS mean, median(r) AS median FROM known GROUP BY user_id),
per_game AS (SELECT appid, avg(r) AS mean, median(r) AS median FROM known GROUP BY appid),
centred AS MATERIALIZED (SELECT user_id, appid, r - mean AS d FROM known JOIN per_user USING (user_id)),
asking AS MATERIALIZED (SELECT * FROM centred WHERE user_id IN (SELECT user_id FROM pairs)),
votes AS MATERIALIZED (SELECT p.user_id, appid, c.user_id AS other_id, d FROM pairs p JOIN centred c USING (appid)),
alike AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other_id, count(*) AS shared_games,
        (sum(a.d * b.d) + 1) / (sqrt(sum(a.d * a.d) * sum(b.d * b.d)) + 1) AS similarity
    FROM asking a JOIN centred b USING (appid) GROUP BY ALL),
sums AS (
    SELECT user_id, appid, count(*) AS n, sum(coalesce(similarity, 1) * d) AS shift,
        sum(abs(coalesce(similarity, 1))) AS weight
    FROM votes LEFT JOIN alike USING (user_id, other_id) GROUP BY ALL),
predicted AS (
    SELECT user_id, appid, n AS n_neighbours, mean + if(weight < 1e-12, 0, shift / weight) AS prediction,
        mean + (1 + shift) / (1 + weight) AS smoothed
    FROM sums JOIN per_user USING (user_id)),
completed AS (
    SELECT pairs.*, prediction, smoothed,
        CASE WHEN prediction IS NOT NULL THEN 'neighbours' WHEN u.mean IS NOT NULL THEN 'user'
            WHEN g.mean IS NOT NULL THEN 'game' ELSE 'global' END AS basis,
        coalesce(u.median, g.median, (SELECT median(r) FROM known)) AS median,
        coalesce(u.mean, g.mean, (SELECT median(r) FROM known)) AS mean
    FROM pairs LEFT JOIN predicted USING (user_id, appid) LEFT JOIN per_user u USING (user_id)
        LEFT JOIN per_game g USING (appid))"""


_CANDIDATES_SQL = """
SELECT user_id, appid FROM requesters, (SELECT DISTINCT appid FROM known) EXCEPT SELECT user_id, appid FROM known"""

_RECOMMENDATIONS_CTE = f"""{REQUESTS_CTE}, {NAMES_CTE},
{_build_predictions_cte(f"SELECT user_id, appid, {bucketize_rating_sql('log_rating', 5, 'ratings')} AS r FROM ratings", _CANDIDATES_SQL)},
lists AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, appid))::INT AS rank,
        appid, app_name, prediction AS score
    FROM predicted LEFT JOIN names USING (appid) QUALIFY rank <= 40)"""

_LOG_RATINGS_SQL = "SELECT user_id, appid, log_rating AS r FROM ratings"
_REQUESTED_PREDICTIONS_CTE = f"{RATINGS_CTE}, {REQUESTS_CTE}, {_build_predictions_cte(_LOG_RATINGS_SQL, 'SELECT * FROM requested')}"
_ERROR_METRICS = "avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse"


def _build_holdout_error_sql(
    rating_col: str,
    holdout_interval: int,
    prediction_cols: str,
    num_buckets: int | None = None,
) -> str:
    rating_expr = (
        bucketize_rating_sql(rating_col, num_buckets, "train")
        if num_buckets
        else rating_col
    )
    return f"""
WITH {RATINGS_CTE},
split AS (SELECT *, (row_number() OVER (ORDER BY appid, user_id) - 1) % {holdout_interval} = 0 AS is_test FROM ratings),
train AS (SELECT * FROM split WHERE NOT is_test),
valued AS (SELECT user_id, appid, is_test, {rating_expr} AS r FROM split),
{_build_predictions_cte("SELECT * FROM valued WHERE NOT is_test", "SELECT * FROM valued WHERE is_test")}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test, count(*) FILTER (basis != 'neighbours') AS n_cold,
    {_ERROR_METRICS}, (max(miss) - min(miss)) / count(*) AS error_spread
FROM (SELECT basis, abs(coalesce({prediction_cols}) - r) AS miss FROM completed)"""


def _build_scheme_comparison_sql(
    metric_cols: str, holdout_interval: int, prediction_cols: str, num_buckets: int
) -> str:
    schemes = [
        ("log", "log", None),
        ("log_levels", "log", num_buckets),
        ("ratio_levels", "ratio", num_buckets),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS scheme, {metric_cols} FROM ({_build_holdout_error_sql(scale + '_rating', holdout_interval, prediction_cols, scheme_buckets)})"
        for name, scale, scheme_buckets in schemes
    )


def _build_training_error_sql(
    predictor: str, rating_col: str, prediction_col: str
) -> str:
    return f"""(
WITH {RATINGS_CTE}, {_build_predictions_cte(f"SELECT user_id, appid, {rating_col} AS r FROM ratings", "SELECT * FROM known")}
SELECT '{predictor}' AS predictor, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, {_ERROR_METRICS}
FROM (SELECT user_id, abs({prediction_col} - r) AS miss FROM completed))"""


RECOMMEND_CF = f"WITH {RATINGS_CTE}, {_RECOMMENDATIONS_CTE} SELECT * FROM lists"

RECOMMEND_CF_AFTER_CRAWL = f"WITH {MERGED_HOLDINGS_CTE}, {build_ratings_cte('merged')}, {_RECOMMENDATIONS_CTE} SELECT * FROM lists"

WATCHLIST_HITS = f"""
WITH {RATINGS_CTE}, {_RECOMMENDATIONS_CTE}
SELECT user_id, appid, rank, rank IS NOT NULL AS hit, count(rank) OVER (PARTITION BY user_id) AS user_hits,
    count(*) OVER (PARTITION BY user_id) AS user_expected
FROM requested LEFT JOIN lists USING (user_id, appid)"""

UNSEEN_CANDIDATES = f"WITH {RATINGS_CTE}, {REQUESTS_CTE}, known AS (SELECT * FROM plays) {_CANDIDATES_SQL}"

CO_RATED = f"""
WITH {RATINGS_CTE}, {REQUESTS_CTE}
SELECT a.user_id, b.user_id AS other_id, appid, a.log_rating AS rating, b.log_rating AS other_rating
FROM ratings a JOIN ratings b USING (appid)
WHERE a.user_id != b.user_id AND a.user_id IN (SELECT user_id FROM requesters)"""

USER_SIMILARITY = f"""
WITH {RATINGS_CTE}, {_build_predictions_cte(_LOG_RATINGS_SQL, "SELECT * FROM rec_requests")}
SELECT * FROM alike WHERE user_id != other_id"""

PREDICT_RATINGS = f"WITH {_REQUESTED_PREDICTIONS_CTE} SELECT * FROM predicted"

PREDICT_WITH_FALLBACK = f"""
WITH {_REQUESTED_PREDICTIONS_CTE}
SELECT user_id, appid, basis, coalesce(c.prediction, median) AS prediction,
    coalesce(c.prediction, mean) AS prediction_mean
FROM completed c"""

CF_HOLDOUT_ERROR = f"""
SELECT n_train, n_test, n_cold, mae, rmse FROM ({_build_holdout_error_sql("log_rating", 100, "prediction, median")})"""

CF_SMOOTHED_ERROR = f"SELECT n_train, n_test, mae, rmse FROM ({_build_holdout_error_sql('log_owned', 1500, 'smoothed, mean')})"

COMPARE_RATING_SCHEMES = _build_scheme_comparison_sql(
    "n_test, mae, rmse", 100, "prediction, median", 5
)

COMPARE_DECILE_SCHEMES = _build_scheme_comparison_sql(
    "n_test, mae, rmse, error_spread", 2000, "prediction, mean", 10
)

CF_TRAINING_ERROR = f"""
{_build_training_error_sql("plain", "ratio_owned", "prediction")} UNION ALL {_build_training_error_sql("smoothed", "log_owned", "smoothed")}"""
