"""Recovery tests for batch jobs and streams, with a simulated crash during the write to each table."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playlens.plans import (
    catalog,
    catalog_sql,
    crawl,
    crawl_sql,
    libraries,
    libraries_sql,
    streams,
    streams_sql,
)
from playlens.sources.formats import Format
from playlens.sources.store import Store, open_text_store
from playlens.streaming.crawl import open_quarantine_store, open_library_store
from tests import odd_rows
from tests.support import assert_same_rows, create_data_dir, run_sql, write_table

QUARANTINE_SCHEMA = "line_no BIGINT, raw_line STRING, problem STRING"


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def with_stops(monkeypatch):
    """Retry a plan until it succeeds. The first write to each table crashes, leaving partial output behind."""
    original_write = Format.write
    crashed_tables = set()

    def failing_write(self, df, path):
        output_dir = Path(path)
        if output_dir.parent in crashed_tables or output_dir.name.endswith("imported"):
            return original_write(self, df, path)
        crashed_tables.add(output_dir.parent)
        output_dir.mkdir(parents=True)
        (output_dir / "part-00000").write_text("made-up remains of a stopped write")
        raise SimulatedCrash

    def run_with_retries(plan, *args):
        crashed_tables.clear()
        while True:
            try:
                return plan(*args)
            except SimulatedCrash:
                continue
            except StreamingQueryException as exc:
                assert "raise Stopped" in str(exc)

    monkeypatch.setattr(Format, "write", failing_write)
    return run_with_retries


def count_added_lines(spark, path: Path, imported_lines: list) -> Counter:
    return Counter(
        row.raw_line for row in open_text_store(spark, path).read().collect()
    ) - Counter(line or "" for line in imported_lines)


def ledger(name: str) -> list:
    return [
        line
        for ledger_name, line in odd_rows.make_tables()["crawl_ledger"]
        if ledger_name == name
    ]


def test_user_crawl_recovers_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, with_stops
):
    expected = run_sql(crawl_sql.COLLECT_FROM_PAGES, odd_dir)
    assert_same_rows(
        with_stops(crawl.collect_from_pages, spark, odd_dir, str(tmp_path)), expected
    )
    assert_same_rows(crawl.collect_from_pages(spark, odd_dir, str(tmp_path)), expected)

    member_ids = run_sql(crawl_sql.HARVEST_MEMBER_IDS, odd_dir)["user_id"].to_pylist()
    imported_lines = [line for (line,) in odd_rows.make_tables()["user_id_lines"]]
    page_urls = [f"{odd_rows.HOST}/groups/a?p={page}" for page in (0, 1, 3)]
    assert count_added_lines(spark, tmp_path / "id_list", imported_lines) == Counter(
        member_ids
    )
    assert count_added_lines(
        spark, tmp_path / "page_ledger", ledger("pages")
    ) == Counter(page_urls)
    assert count_added_lines(
        spark, tmp_path / "user_ledger", ledger("users")
    ) == Counter(expected["user_id"].to_pylist())


def test_catalog_merge_is_idempotent_across_restarts(
    spark, odd_dir, tmp_path, with_stops
):
    expected = run_sql(catalog_sql.MERGE_CATALOG, odd_dir)
    assert_same_rows(
        with_stops(catalog.merge_catalog, spark, odd_dir, str(tmp_path)), expected
    )
    assert_same_rows(catalog.merge_catalog(spark, odd_dir, str(tmp_path)), expected)
    assert count_added_lines(spark, tmp_path / "app_ledger", ledger("apps")) == Counter(
        ["5", "100", "101", "102", "105"]
    )


def test_full_payloads_are_preserved_after_restarts_and_cleaning(
    spark, tiny_dir, tmp_path, with_stops
):
    expected = run_sql(catalog_sql.STORED_PAYLOADS, tiny_dir)
    assert all(
        field in "".join(expected["payload"].to_pylist())
        for field in ("playtime_recent", "website")
    )
    assert_same_rows(
        with_stops(catalog.stored_payloads, spark, tiny_dir, str(tmp_path)), expected
    )
    assert_same_rows(catalog.stored_payloads(spark, tiny_dir, str(tmp_path)), expected)


@pytest.mark.parametrize("plan", [libraries.load_libraries])
def test_rerun_overwrites_previous_output(spark, odd_dir, tmp_path, plan):
    first_result = plan(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(plan(spark, odd_dir, str(tmp_path)), first_result)


def test_writes_pending_queues_and_incomplete_fetches(spark, odd_dir, tmp_path):
    pending = crawl.pending_crawl_keys(spark, odd_dir, str(tmp_path)).collect()
    for name in ("users", "apps"):
        queued = count_added_lines(spark, tmp_path / f"pending_{name}", [])
        assert queued and queued == Counter(
            row.pending_key for row in pending if row.ledger == name
        )
    catalog.build_game_catalog(spark, odd_dir, str(tmp_path))
    store = Store(
        spark,
        tmp_path / "incomplete",
        "appid BIGINT, endpoint STRING, reason STRING, attempts BIGINT",
    )
    assert_same_rows(store.read(), run_sql(catalog_sql.INCOMPLETE_FETCHES, odd_dir))


def test_micro_batch_writes_only_changed_rows(spark, tmp_path):
    entries = [(entry, f"u{entry % 20}", entry // 20, None, 10) for entry in range(200)]
    write_table(tmp_path / "playtimes.parquet" / "0.parquet", "playtimes", entries)
    streams.stream_game_means(spark, str(tmp_path), str(tmp_path / "work"))
    corrections = [(900, "u0", 3, None, 0), (-1, "u0", 4, None, 7)]
    write_table(tmp_path / "playtimes.parquet" / "1.parquet", "playtimes", corrections)
    means_df = streams.stream_game_means(spark, str(tmp_path), str(tmp_path / "work"))
    assert means_df.filter("total_minutes != 200").collect() == [
        (3, 20, 19, 190, 10.0, 9.5)
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/work/playtime_stream/games/*batch-1").count()
        == 1
    )


def test_playtime_upsert_is_applied_exactly_once(spark, odd_dir, tmp_path, with_stops):
    expected = run_sql(libraries_sql.UPSERT_PLAYTIMES, odd_dir)
    assert_same_rows(
        with_stops(libraries.upsert_playtimes, spark, odd_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        libraries.upsert_playtimes(spark, odd_dir, str(tmp_path)), expected
    )

    num_rejected = sum(
        run_sql(libraries_sql.VALIDATE_LIBRARY_LINES, odd_dir)["rejected"].to_pylist()
    )
    assert (
        Store(spark, tmp_path / "quarantine", QUARANTINE_SCHEMA).read().count()
        == num_rejected
    )


def test_crawls_in_same_work_dir_are_merged_incrementally(spark, odd_dir, tmp_path):
    tables = odd_rows.make_tables()
    work_dir = str(tmp_path / "work")
    partial_tables = {
        "library_lines": tables["library_lines"][:2],
        "app_fetches": tables["app_fetches"][-5:],
    }
    initial_dir = create_data_dir(tmp_path / "earlier", tables | partial_tables)
    for plan, sql in (
        (libraries.upsert_playtimes, libraries_sql.UPSERT_PLAYTIMES),
        (catalog.merge_catalog, catalog_sql.MERGE_CATALOG),
    ):
        assert_same_rows(plan(spark, initial_dir, work_dir), run_sql(sql, initial_dir))
        assert_same_rows(
            plan(spark, odd_dir, work_dir).drop("outcome"),
            run_sql(sql, odd_dir).drop_columns("outcome"),
        )


def test_reachable_users_are_appended_without_duplicates(spark, odd_dir, tmp_path):
    (tmp_path / "id_list").mkdir()
    (tmp_path / "id_list" / "earlier.txt").write_text("a\n")
    reachable_users = crawl.reachable_users(spark, odd_dir, str(tmp_path)).collect()
    assert count_added_lines(spark, tmp_path / "id_list", []) == Counter(
        row.user_id for row in reachable_users
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ingest_libraries", "library_lines"),
        ("stream_pending_users", "user_id_lines"),
        ("stream_game_means", "playtimes"),
        ("stream_crawl_outcomes", "library_lines"),
    ],
)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, odd_dir, tmp_path, with_stops, name, table
):
    tables = odd_rows.make_tables()
    input_dir = tmp_path / "data"
    write_table(
        input_dir / "crawl_ledger.parquet", "crawl_ledger", tables["crawl_ledger"]
    )
    rows = tables[table]
    for batch_id, start in enumerate((2, 0, 1)):
        batch = random.Random(batch_id).sample(rows[start::3], len(rows[start::3]))
        write_table(
            input_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, batch
        )
        plan = getattr(streams, name)
        args = spark, str(input_dir), str(tmp_path / "work")
        result_df = with_stops(plan, *args) if batch_id < 2 else plan(*args)
    assert_same_rows(result_df, run_sql(getattr(streams_sql, name.upper()), odd_dir))

    if name == "stream_ingest_libraries":
        num_rejected = sum(
            run_sql(libraries_sql.VALIDATE_LIBRARY_LINES, odd_dir)[
                "rejected"
            ].to_pylist()
        )
        assert (
            open_quarantine_store(spark, f"{tmp_path}/work/library_stream")
            .read()
            .count()
            == num_rejected
        )
        stored_df = (
            open_library_store(spark, f"{tmp_path}/work/library_stream")
            .read()
            .select("line_no", "raw_line")
        )
        assert set(stored_df.collect()) <= {
            (line_no, raw_line) for line_no, _, raw_line in rows
        }
