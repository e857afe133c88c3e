"""One-time import of raw crawler files into a data directory, so that later runs read Parquet."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playlens.operators import libraries
from playlens.operators.relational import with_row_number, create_literal_table
from playlens.sources import files, schemas


@dataclass(frozen=True)
class RawFiles:
    """Paths to the raw inputs. Each is optional and may be a file or a directory."""

    libraries: str | None = None
    catalog: str | None = None
    app_list: str | None = None
    user_ids: str | None = None
    user_ledger: str | None = None
    app_ledger: str | None = None
    page_ledger: str | None = None
    requesters: str | None = None
    blocked_apps: str | None = None
    stop_words: str | None = None


def import_files(spark: SparkSession, raw: RawFiles, data_dir: str) -> None:
    """Write every table to a new data directory. Tables without a source are written empty.

    The library lines also seed the playtime log.
    """
    dfs_by_table = {
        name: [create_literal_table(spark, [], schema)]
        for name, schema in schemas.TABLE_SCHEMAS.items()
    }
    if raw.libraries:
        lines = files.read_lines(spark, raw.libraries)
        playtime_log = with_row_number(
            libraries.holdings(libraries.parse_valid_records(lines)),
            ["line_no", "appid"],
            "entry_id",
        )
        dfs_by_table["library_lines"].append(lines)
        dfs_by_table["playtimes"].append(
            playtime_log.withColumnRenamed("minutes", "playtime_forever").drop(
                "line_no"
            )
        )
    if raw.catalog:
        dfs_by_table["catalog_records"].append(files.read_catalog(spark, raw.catalog))
    if raw.app_list:
        dfs_by_table["app_list"].append(files.read_app_list(spark, raw.app_list))
    if raw.user_ids:
        dfs_by_table["user_id_lines"].append(files.read_text(spark, raw.user_ids))
    for ledger, path in (
        ("users", raw.user_ledger),
        ("apps", raw.app_ledger),
        ("pages", raw.page_ledger),
    ):
        if path:
            dfs_by_table["crawl_ledger"].append(
                files.read_text(spark, path).withColumn("ledger", F.lit(ledger))
            )
    for table, path, column_expr in (
        ("rec_requests", raw.requesters, "key AS user_id"),
        ("blocked_apps", raw.blocked_apps, "bigint(key) AS appid"),
        ("stop_words", raw.stop_words, "lower(key) AS word"),
    ):
        if path:
            dfs_by_table[table].append(
                files.read_id_list(spark, path).selectExpr(column_expr).distinct()
            )

    for name, dfs in dfs_by_table.items():
        table = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        table.write.parquet(f"{data_dir}/{name}.parquet")
