"""Input loaders shared by the plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.jobs.holdings import holdings_table
from playlens.jobs.users import UserCrawl, collect_libraries
from playlens.operators import (
    catalog,
    features,
    holdings,
    libraries,
    profiles,
    ratings,
    sampling,
)
from playlens.scratch import materialize, new_scratch_folder
from playlens.sources.store import open_text_store
from playlens.sources.tables import read_table

# Idempotency key that ensures a work folder is initialized from the data folder only once.
IMPORT_LABEL = "imported"


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def ledger(self, name: str) -> DataFrame:
        return (
            self.table("crawl_ledger")
            .filter(F.col("ledger") == name)
            .select("raw_line")
        )

    def records(self) -> DataFrame:
        return libraries.parse_valid_records(self.table("library_lines"))

    def holdings(self, users: DataFrame | None = None) -> DataFrame:
        """Return current holdings, optionally filtered to ``users`` before the shuffle."""
        playtimes = self.table("playtimes")
        return holdings.get_current_holdings(
            playtimes if users is None else holdings.filter_by_users(playtimes, users)
        )

    def plays(self, users: DataFrame | None = None) -> DataFrame:
        return holdings.filter_played(self.holdings(users))

    def trusted_plays(self, users: DataFrame | None = None) -> DataFrame:
        """Return play records whose playtime can be used as a label, excluding blocked apps."""
        return holdings.exclude_games(self.plays(users), self.table("blocked_apps"))

    def ratings(self) -> DataFrame:
        return ratings.compute_playtime_ratings(self.holdings())

    def stored_ratings(self, *columns: str) -> DataFrame:
        """Materialize the selected rating columns to avoid recomputation in plans that reuse them."""
        return materialize(self.ratings().select(*columns))

    def requesters(self) -> DataFrame:
        return holdings.get_distinct_users(self.table("rec_requests"))

    def draws(self, sample_size: int, seed: int = 0) -> DataFrame:
        return materialize(
            sampling.sample_users(self.table("playtimes"), sample_size, seed)
        )

    def requested_pairs(self) -> DataFrame:
        return self.table("rec_requests").dropna().distinct()

    def games(self) -> DataFrame:
        return catalog.get_valid_games(self.table("catalog_records"))

    def design(self) -> DataFrame:
        return features.design(profiles.build_lenient_profiles(self.games()))

    def categorical_profiles(self) -> DataFrame:
        return profiles.categorical_profiles(self.games())

    def encoded_profiles(self) -> DataFrame:
        return features.encoded_profiles(self.categorical_profiles())

    def named(self, recommendations: DataFrame) -> DataFrame:
        return catalog.attach_names(recommendations, self.table("app_list"))


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or new_scratch_folder(spark, "work")


def import_lines(lines: DataFrame, path: str) -> str:
    """Initialize the text store at ``path`` from ``lines`` unless already imported, and return the path."""
    open_text_store(lines.sparkSession, path).append(lines, label=IMPORT_LABEL)
    return path


def import_holdings(inputs: Inputs, path: str) -> str:
    """Initialize the holdings table at ``path`` from the playtime log unless already imported, and return the path."""
    holdings_table(inputs.spark, path).replace(
        inputs.holdings().drop("entry_id", "versions"), label=IMPORT_LABEL
    )
    return path


def collect_and_read_libraries(inputs: Inputs, work_dir: str) -> DataFrame:
    """Store the libraries of the data folder's pending users, then return all library records in ``work_dir``."""
    crawl = UserCrawl.under(work_dir)
    import_lines(inputs.table("user_id_lines"), crawl.id_list)
    import_lines(inputs.ledger("users"), crawl.user_ledger)
    return collect_libraries(
        inputs.table("library_lines"), crawl.id_list, crawl.user_ledger, crawl.libraries
    )
