"""Parsing of saved catalog crawl responses: a ``schema`` payload, ``details`` payload and ``store`` page per app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import markup
from playlens.functions.documents import parse_json_object
from playlens.functions.text import trimmed
from playlens.operators.relational import keep_last
from playlens.sources import schemas

# CSS class of the element that contains the player tags on a store page.
TAG_CSS_CLASS = "glance_tags popular_tags"
REQUIRED_ENDPOINTS = ("schema", "details")

_PLACEHOLDER_SCHEMA = "_unused STRING"


def extract_store_page_tags(
    fetches: DataFrame, css_class: str = TAG_CSS_CLASS
) -> DataFrame:
    """Extract the player tags from each app's latest saved store page, in page order."""
    tags_html = F.coalesce(F.get(markup.div_contents("body", css_class), 0), F.lit(""))
    pages = fetches.filter("endpoint = 'store' AND body IS NOT NULL")
    page_tags = pages.select(
        "appid",
        "fetch_id",
        F.transform(markup.anchor_texts(tags_html), trimmed).alias("tags"),
    )
    return keep_last(page_tags, ["appid"], "fetch_id").drop("fetch_id")


def assemble_records(apps: DataFrame, fetches: DataFrame) -> DataFrame:
    """Build a catalog record for each app whose latest ``details`` payload is well-formed, even if the lookup failed.

    ``details`` holds the fields declared in the schema, and ``raw_details`` holds the full payload.
    """
    payloads = fetches.filter(
        F.col("endpoint").isin(*REQUIRED_ENDPOINTS) & F.col("body").isNotNull()
    )
    latest_payloads = payloads.groupBy("appid").agg(
        *(
            F.expr(f"max_by(body, if(endpoint = '{name}', fetch_id, NULL)) AS {name}")
            for name in REQUIRED_ENDPOINTS
        )
    )
    parsed = apps.join(latest_payloads, "appid").select(
        "*", parse_json_object("details", _PLACEHOLDER_SCHEMA).alias("whole")
    )
    first_entry = F.get(F.map_values(F.from_json("details", "MAP<STRING, STRING>")), 0)
    return (
        parsed.filter("whole IS NOT NULL")
        .join(extract_store_page_tags(fetches), "appid", "left")
        .select(
            "appid",
            "app_name",
            F.expr("coalesce(schema, '{}') AS stats_schema"),
            F.from_json(first_entry, schemas.DETAILS_TYPE).alias("details"),
            F.expr("coalesce(tags, array()) AS tags"),
            F.col("details").alias("raw_details"),
        )
    )


def find_incomplete_fetches(apps: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each app's required endpoints that lack a valid payload, with the ``reason`` and number of ``attempts``."""
    fetch_summary = (
        fetches.filter(F.col("endpoint").isin(*REQUIRED_ENDPOINTS))
        .groupBy("appid", "endpoint")
        .agg(
            F.expr("max_by(body, if(body IS NULL, NULL, fetch_id)) AS body"),
            F.expr("count(*) AS attempts"),
        )
    )
    required = apps.select(
        "appid", F.explode(F.lit(list(REQUIRED_ENDPOINTS))).alias("endpoint")
    )
    joined = required.join(fetch_summary, ["appid", "endpoint"], "left")
    classified = joined.select(
        "*", parse_json_object("body", _PLACEHOLDER_SCHEMA).alias("whole")
    ).selectExpr(
        "appid",
        "endpoint",
        """CASE
            WHEN attempts IS NULL THEN 'unfetched'
            WHEN body IS NULL THEN 'failed'
            WHEN whole IS NULL THEN 'malformed'
            WHEN size(json_object_keys(body)) = 0 THEN 'empty' END AS reason""",
        "coalesce(attempts, 0) AS attempts",
    )
    return classified.filter("reason IS NOT NULL")
