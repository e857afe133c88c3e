"""User crawl jobs: extract user ids from saved community pages, then store those users' libraries.

Each job writes its rows to a store first, then syncs the id list and the ledger from that store. An interrupted job
can therefore be rerun safely: no row is written twice, and nothing is marked complete before it is stored.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from playlens.operators import friends, ledgers, libraries, pages
from playlens.operators.relational import keep_first
from playlens.scratch import materialize
from playlens.sources import schemas
from playlens.sources.formats import JSON_LINES
from playlens.sources.store import Store, open_text_store


@dataclass(frozen=True)
class UserCrawl:
    """Storage paths for the state of a user crawl."""

    id_list: str
    page_ledger: str
    member_links: str
    user_ledger: str
    libraries: str

    @classmethod
    def under(cls, base_dir: str) -> UserCrawl:
        return cls(*(f"{base_dir}/{field.name}" for field in fields(cls)))


def harvest_member_ids(
    saved_pages: DataFrame,
    id_list_path: str,
    ledger_path: str,
    links_path: str,
    site: pages.SiteConfig = pages.SiteConfig(),
) -> DataFrame:
    """Append the members of all unprocessed pages to the id list, and return every link extracted so far."""
    spark = saved_pages.sparkSession
    link_store = Store(
        spark, links_path, "page_url STRING, link_no INT, href STRING, user_id STRING"
    )
    ledger = open_text_store(spark, ledger_path)

    pending_pages = ledgers.exclude_completed(
        pages.get_listed_member_pages(saved_pages, site), "url", ledger.read()
    )
    new_pages = pending_pages.join(
        link_store.read().selectExpr("page_url AS url").distinct(), "url", "left_anti"
    )
    links = pages.member_links(new_pages, site, keep_empty_pages=True)
    link_store.append(
        pages.resolve_members(links, pages.extract_profile_ids(saved_pages, site))
    )

    open_text_store(spark, id_list_path).follow(
        link_store, lambda df: df.filter("link_no IS NOT NULL").select("user_id")
    )
    ledger.follow(
        link_store, lambda df: df.filter("coalesce(link_no, 1) = 1").select("page_url")
    )
    return link_store.read().filter("link_no IS NOT NULL")


def collect_libraries(
    responses: DataFrame, id_list_path: str, ledger_path: str, libraries_path: str
) -> DataFrame:
    """Store the first valid response for each pending user in the id list, and return all stored records."""
    spark = responses.sparkSession
    store = Store(spark, libraries_path, schemas.STORED_LIBRARY_SCHEMA, JSON_LINES)
    ledger = open_text_store(spark, ledger_path)

    def sync_ledger() -> None:
        ledger.follow(store, lambda df: df.select("user"))

    sync_ledger()
    pending = ledgers.get_pending_keys(
        open_text_store(spark, id_list_path).read(), ledger.read()
    )
    first_records = keep_first(
        libraries.get_valid_records(libraries.parse_lines(responses), "raw_line"),
        ["user_id"],
        "line_no",
    )
    new_records = first_records.join(
        pending.selectExpr("pending_key AS user_id"), "user_id"
    )
    store.append(
        new_records.selectExpr("user_id AS user", "ownedGames", "line_no", "raw_line")
    )
    sync_ledger()
    return store.read().withColumnRenamed("user", "user_id")


def collect_from_pages(
    saved_pages: DataFrame,
    responses: DataFrame,
    crawl: UserCrawl,
    site: pages.SiteConfig = pages.SiteConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Extract member ids, then collect their libraries. Return all extracted links and all stored records."""
    links = harvest_member_ids(
        saved_pages, crawl.id_list, crawl.page_ledger, crawl.member_links, site
    )
    return links, collect_libraries(
        responses, crawl.id_list, crawl.user_ledger, crawl.libraries
    )


def queue_pending_keys(
    requested_lines: DataFrame, ledger_path: str, queue_path: str
) -> DataFrame:
    """Overwrite a crawler's queue with the requested keys missing from its ledger, and return those keys."""
    spark = requested_lines.sparkSession
    pending = materialize(
        ledgers.get_pending_keys(
            requested_lines, open_text_store(spark, ledger_path).read()
        )
    )
    open_text_store(spark, queue_path).replace(pending.select("pending_key"))
    return pending


def discover_friends(
    friend_lists: DataFrame, seeds: DataFrame, id_list_path: str
) -> DataFrame:
    """Append users reachable from ``seeds`` to the id list, skipping existing ids. Return all reachable users."""
    reachable_users = friends.find_reachable_users(
        friends.extract_friend_edges(friend_lists), seeds
    )
    id_store = open_text_store(friend_lists.sparkSession, id_list_path)
    id_store.append(
        ledgers.exclude_completed(reachable_users, "user_id", id_store.read()).select(
            "user_id"
        )
    )
    return reachable_users
