"""Load raw crawled library lines into the holdings table and refresh recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.models.collaborative.recommend import recommend
from playlens.operators import holdings, libraries
from playlens.operators.catalog import attach_names
from playlens.scratch import materialize
from playlens.sources.store import Store, compute_content_label, publish


def parse_and_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the lines once, overwrite the quarantine table with the invalid ones, and return all parsed lines."""
    parsed = materialize(libraries.clear_valid_raw_lines(libraries.parse_lines(lines)))
    publish(libraries.rejected(parsed), quarantine_path)
    return parsed


def load_libraries(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite ``table_path`` with one row per user and owned game, and return the written table."""
    return publish(
        libraries.holdings(
            libraries.get_valid_records(parse_and_quarantine(lines, quarantine_path))
        ),
        table_path,
    )


def holdings_table(spark: SparkSession, path: str) -> Store:
    """Open the holdings store. ``outcome`` records how the latest crawl affected each row."""
    return Store(
        spark,
        path,
        "user_id STRING, appid BIGINT, game_name STRING, minutes BIGINT, outcome STRING",
    )


def apply_crawl(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Atomically upsert the crawled libraries into the holdings store. Reapplying the same lines is a no-op."""
    store = holdings_table(lines.sparkSession, table_path)
    crawl_label = compute_content_label(lines.select("line_no", "raw_line"))
    if not store.has(crawl_label):
        crawled_holdings = libraries.holdings(
            libraries.get_valid_records(parse_and_quarantine(lines, quarantine_path))
        )
        store.replace(
            holdings.upsert(store.read(), crawled_holdings), label=crawl_label
        )
    return store.read()


def refresh_recommendations(
    lines: DataFrame,
    users: DataFrame,
    app_list: DataFrame,
    table_path: str,
    quarantine_path: str,
    output_path: str,
    k: int = 40,
) -> DataFrame:
    """Apply a crawl, then overwrite and return the collaborative filtering recommendations for ``users``."""
    merged = apply_crawl(lines, table_path, quarantine_path)
    return publish(attach_names(recommend(merged, users, k), app_list), output_path)
