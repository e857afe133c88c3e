"""Pipelines that build, clean and summarize the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs import catalog as jobs
from playlens.operators import catalog, fetches, ledgers, statistics
from playlens.plans.inputs import (
    IMPORT_LABEL,
    Inputs,
    collect_and_read_libraries,
    import_lines,
    resolve_work_folder,
)
from playlens.sources.files import read_app_list

_SUCCESS = "details.success <=> true AS success"
_TYPE = "details.data.type AS app_type"


def app_names(
    spark: SparkSession, data_dir: str, document: str | None = None
) -> DataFrame:
    """Return one display name per app, from the store's JSON ``document`` if given, else the ``app_list`` table."""
    return catalog.get_latest_app_names(
        read_app_list(spark, document)
        if document
        else Inputs(spark, data_dir).table("app_list")
    )


def store_page_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user tags from each saved store page."""
    return fetches.extract_store_page_tags(Inputs(spark, data_dir).table("app_fetches"))


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing payloads of pending apps."""
    data = Inputs(spark, data_dir)
    pending = ledgers.exclude_completed(
        catalog.get_latest_app_names(data.table("app_list")),
        "appid",
        data.ledger("apps"),
    )
    return fetches.find_incomplete_fetches(pending, data.table("app_fetches"))


def _run_catalog_build(data: Inputs, folder: str) -> DataFrame:
    ledger = import_lines(data.ledger("apps"), f"{folder}/app_ledger")
    return jobs.build_catalog(
        data.table("app_list"),
        data.table("app_fetches"),
        ledger,
        f"{folder}/new_records",
        f"{folder}/incomplete",
    )


def build_game_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and write catalog records for pending apps."""
    return _run_catalog_build(
        Inputs(spark, data_dir), resolve_work_folder(spark, work_dir)
    ).selectExpr(
        "appid",
        "app_name",
        _TYPE,
        "details.data.name AS store_name",
        "details.data.required_age",
        "details.data.price_overview.initial AS price",
        "tags",
        "stats_schema",
    )


def clean_game_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the catalog, keeping the first record of each app."""
    records = Inputs(spark, data_dir).table("catalog_records")
    deduplicated = jobs.clean_catalog(
        records, f"{resolve_work_folder(spark, work_dir)}/cleaned_records"
    )
    description_expr = "details.data.detailed_description AS description"
    return deduplicated.selectExpr(
        "appid",
        "line_no",
        "app_name",
        "tags",
        _SUCCESS,
        _TYPE,
        description_expr,
        "dropped",
    )


def merge_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert newly built records into the deduplicated catalog, leaving existing apps unchanged."""
    data = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    jobs.merge_records(
        catalog.deduplicate_records(data.table("catalog_records")),
        f"{folder}/catalog",
        IMPORT_LABEL,
    )
    merged = jobs.merge_records(_run_catalog_build(data, folder), f"{folder}/catalog")
    return merged.selectExpr("appid", "app_name", _SUCCESS, _TYPE, "tags", "outcome")


def stored_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the library and catalog crawls, clean the new catalog, and read back the raw API responses."""
    data = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    libraries = collect_and_read_libraries(data, folder)
    new_records = _run_catalog_build(data, folder).selectExpr("*", "0L AS line_no")
    records = jobs.clean_catalog(new_records, f"{folder}/cleaned_new_records")
    unpivot_expr = "stack(2, 'details', string(appid), raw_details, 'schema', string(appid), stats_schema)"
    library_payloads = libraries.selectExpr(
        "'library' AS part", "user_id AS record_key", "raw_line AS payload"
    )
    return library_payloads.union(records.selectExpr(unpivot_expr))


def item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus for the text jobs: the store name and description of each valid game that has one."""
    return catalog.get_descriptions(Inputs(spark, data_dir).games())


def item_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all genres of each valid game."""
    return (
        Inputs(spark, data_dir)
        .games()
        .selectExpr("appid", "coalesce(genres, array()) AS genres")
    )


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of games by their first genre."""
    return statistics.compute_genre_distribution(
        catalog.flatten_app_records(Inputs(spark, data_dir).table("catalog_records"))
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of games by category."""
    return statistics.compute_category_distribution(Inputs(spark, data_dir).games())


def achievement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all valid games and those with achievements."""
    return statistics.compute_achievement_stats(Inputs(spark, data_dir).games())
