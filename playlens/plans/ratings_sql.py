"""DuckDB SQL equivalents of the plans in :mod:`playlens.plans.ratings`."""

from playlens.plans.inputs_sql import HOLDINGS_CTE


def build_ratings_cte(holdings_table: str) -> str:
    return f"""
ratings AS (
    SELECT user_id, appid, minutes, (minutes + 1) / (p + 1) AS ratio_rating,
        (ln(minutes) + 1) / (ln(p) + 1) AS log_rating, (minutes + 1) / (o + 1) AS ratio_owned,
        (ln(minutes) + 1) / (ln(o) + 1) AS log_owned
    FROM {holdings_table} JOIN (SELECT appid, avg(nullif(minutes, 0)) AS p, avg(minutes) AS o FROM {holdings_table} GROUP BY appid)
        USING (appid)
    WHERE minutes > 0)"""


def bucketize_rating_sql(rating_column: str, num_levels: int, fit_table: str) -> str:
    quantiles = [i / num_levels for i in range(1, num_levels)]
    boundaries = [
        f"(SELECT round(quantile_cont(fitted.{rating_column}, {q}), 9) FROM {fit_table} fitted)"
        for q in quantiles
    ]
    return " + ".join(
        [
            "1",
            *(
                f"({boundary} <= round({rating_column}, 9))::INT"
                for boundary in boundaries
            ),
        ]
    )


RATINGS_CTE = f"{HOLDINGS_CTE}, {build_ratings_cte('holdings')}"

PLAYTIME_RATINGS = f"WITH {RATINGS_CTE} SELECT * FROM ratings"

RATING_LEVELS = f"""
WITH {RATINGS_CTE}
SELECT user_id, appid, log_rating, {bucketize_rating_sql("log_rating", 5, "ratings")} AS quintile,
    {bucketize_rating_sql("log_rating", 10, "ratings")} AS decile
FROM ratings"""

EQUAL_WIDTH_LEVELS = f"""
WITH {RATINGS_CTE}, bounds AS (SELECT min(ratio_owned) AS lo, (max(ratio_owned) - lo) / 10 AS width FROM ratings)
SELECT user_id, appid, ratio_owned AS rating, width,
    if(width = 0, 1, least(10, 1 + floor(round((ratio_owned - lo) / width, 9))))::INT AS rating_level
FROM ratings, bounds"""

RATING_SUMMARY = f"""
WITH {RATINGS_CTE}
SELECT scheme, count(*) AS n_ratings, min(r) AS min_rating, max(r) AS max_rating, max(r) - min(r) AS rating_range,
    median(r) AS median_rating
FROM ratings UNPIVOT (r FOR scheme IN (ratio_rating, log_rating, ratio_owned, log_owned)) GROUP BY scheme"""

RATING_BASELINES = f"""
WITH {RATINGS_CTE}
SELECT side, entity_id, count(*) AS n_ratings, avg(log_rating) AS mean_rating, median(log_rating) AS median_rating
FROM (SELECT unnest(['user', 'game']) AS side, unnest([user_id, appid::VARCHAR]) AS entity_id, log_rating FROM ratings)
GROUP BY ALL"""

RATING_QUANTILES = f"""
WITH {RATINGS_CTE}
SELECT scheme, unnest(range(10, 101, 10))::INT AS pct,
    unnest(quantile_cont(r, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS cut
FROM ratings UNPIVOT (r FOR scheme IN (ratio_rating, log_rating)) GROUP BY scheme"""
