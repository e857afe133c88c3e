"""Jobs that build, deduplicate and merge the catalog.

Catalogs are JSON Lines files of ``{appid, name, schema, details, tags}``. Records built by this module also include
the full store API response as ``raw_details``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import catalog, fetches, ledgers
from playlens.scratch import materialize
from playlens.sources import schemas
from playlens.sources.formats import JSON_LINES
from playlens.sources.store import (
    Store,
    compute_content_label,
    publish,
    open_text_store,
)

log = logging.getLogger(__name__)

_RECORD_COLUMNS = [
    "appid",
    "app_name",
    "stats_schema",
    "details",
    "tags",
    "raw_details",
]


def build_catalog(
    app_list: DataFrame,
    responses: DataFrame,
    ledger_path: str,
    records_path: str,
    gaps_path: str,
) -> DataFrame:
    """Append a record for each pending app with a successful store response, and return all records built so far.

    Apps with ``details.success`` false are also marked complete. Missing payloads are listed at ``gaps_path``.
    """
    spark = app_list.sparkSession
    store = Store(spark, records_path, schemas.STORED_DOCUMENT_SCHEMA, JSON_LINES)
    ledger = open_text_store(spark, ledger_path)

    pending = materialize(
        ledgers.exclude_completed(
            catalog.get_latest_app_names(app_list), "appid", ledger.read()
        )
    )
    assembled = materialize(fetches.assemble_records(pending, responses))
    new_records = assembled.filter("details.success").join(
        store.read(), "appid", "left_anti"
    )
    store.append(catalog.to_documents(new_records))
    publish(fetches.find_incomplete_fetches(pending, responses), gaps_path)
    ledger.follow(store, lambda documents: documents.selectExpr("string(appid)"))
    ledger.append(assembled.filter("NOT details.success").selectExpr("string(appid)"))
    return catalog.from_documents(store.read())


def clean_catalog(records: DataFrame, output_path: str) -> DataFrame:
    """Keep the first record of each app, overwrite the catalog at ``output_path``, and return the written records."""
    deduped = catalog.deduplicate_records(_ensure_raw_details(records)).select(
        *_RECORD_COLUMNS, "line_no", "dropped"
    )
    published = catalog.from_documents(
        publish(catalog.to_documents(deduped), output_path, JSON_LINES)
    )
    log.info("kept %d records at %s", published.count(), output_path)
    return published


def catalog_table(spark: SparkSession, path: str) -> Store:
    """Open the cleaned catalog table. The ``batch`` column identifies the merge that inserted each record."""
    record_schema = f"appid BIGINT, app_name STRING, stats_schema STRING, details {schemas.DETAILS_TYPE}, tags ARRAY<STRING>"
    return Store(spark, path, f"{record_schema}, raw_details STRING, batch STRING")


def merge_records(
    records: DataFrame, table_path: str, batch_id: str | None = None
) -> DataFrame:
    """Insert the ``records`` whose apps are not yet in the table. Expects one record per app.

    The merge is idempotent per ``batch_id``, which is derived from the appids by default. Returns the whole table,
    with each app's ``outcome`` from when the batch was first applied: inserted, skipped or kept.
    """
    store = catalog_table(records.sparkSession, table_path)
    batch_id = batch_id or compute_content_label(records.select("appid"))
    new_records = _ensure_raw_details(records).join(store.read(), "appid", "left_anti")
    store.append(
        new_records.select(*_RECORD_COLUMNS, F.lit(batch_id).alias("batch")),
        label=batch_id,
    )
    source_keys = records.selectExpr("appid", "true AS offered")
    outcome = (
        F.when(F.col("batch") == batch_id, "inserted")
        .when(F.col("offered"), "skipped")
        .otherwise("kept")
    )
    return (
        store.read()
        .join(source_keys, "appid", "left")
        .select(*_RECORD_COLUMNS, outcome.alias("outcome"))
    )


def _ensure_raw_details(records: DataFrame) -> DataFrame:
    """Add a null ``raw_details`` column if it is missing, as it is in records from older crawls."""
    return (
        records
        if "raw_details" in records.columns
        else records.withColumn("raw_details", F.expr("string(NULL)"))
    )
