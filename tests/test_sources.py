from __future__ import annotations

import itertools
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from playlens import cli, scratch
from playlens.operators.relational import create_literal_table
from playlens.plans import catalog, libraries
from playlens.plans.inputs import Inputs
from playlens.sources import files
from playlens.sources.formats import CSV, JSON_LINES
from playlens.sources.store import KeyedStore, Store, publish, open_text_store
from tests.support import assert_same_rows, to_sorted_rows, settings


def keys(spark, *values):
    return create_literal_table(spark, [(value,) for value in values], "key STRING")


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=["csv", "json"])
def test_round_trip_preserves_special_characters_and_nulls(
    spark, tmp_path, file_format
):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "a", "é", "﻿"]
    texts = [
        None,
        "null",
        "\\N",
        *{"".join(parts) for parts in itertools.product(fragments, repeat=3)},
    ]
    rows = [
        (text, {None: None, "": []}.get(text, [text, None]), 2**62 + n, 0.1, text)
        for n, text in enumerate(texts)
    ]
    df = create_literal_table(
        spark,
        rows,
        "first STRING, list ARRAY<STRING>, id BIGINT, x DOUBLE, last STRING",
    )
    assert_same_rows(publish(df, tmp_path / "out", file_format), df)


def test_store_reads_only_committed_writes(spark, tmp_path):
    (tmp_path / "older.txt").write_text("old\n")
    store = open_text_store(spark, tmp_path)
    store.append(keys(spark, "a"), label="one")
    store.append(keys(spark, "again"), label="one")
    uncommitted_dir = tmp_path / "00000002-replace-two"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.txt").write_text("half written\n")
    snapshot_df = store.read()
    assert to_sorted_rows(snapshot_df) == [("a",), ("old",)]

    store.replace(snapshot_df.selectExpr("upper(raw_line)"), label="two")
    store.append(keys(spark, "b"))
    assert to_sorted_rows(store.read()) == [("A",), ("OLD",), ("b",)]
    assert to_sorted_rows(snapshot_df) == [("a",), ("old",)]
    assert {path.split("/")[-2] for path in store.superseded()} == {
        "00000001-append-one"
    }
    with pytest.raises(ValueError, match="label"):
        store.append(keys(spark, "c"), label="../elsewhere")


def test_upserts_stay_idempotent_after_compaction_and_retention(spark, tmp_path):
    store = KeyedStore(spark, tmp_path, "key STRING, n INT", ["key"], compact_every=2)
    for batch_id, batch in enumerate([["a", None], ["a", "b"], [None], ["b"]]):
        store.upsert(
            keys(spark, *batch).selectExpr("key", f"{batch_id} AS n"),
            label=f"batch-{batch_id}",
        )
    assert len({path.split("/")[-2] for path in store.superseded()}) == 3
    for path in store.superseded():
        Path(urlparse(path).path).unlink()
    store.upsert(keys(spark, "a").selectExpr("key", "9 AS n"), label="batch-0")
    assert dict(to_sorted_rows(store.read())) == {"a": 1, None: 2, "b": 3}
    assert to_sorted_rows(store.read(matching=keys(spark, "b", "c"))) == [("b", 3)]


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:1000]))
    (tmp_path / "b.txt").write_text("\n".join(lines[1000:]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert sorted(files.read_lines(spark, tmp_path).collect()) == list(
            enumerate(lines)
        )


def test_writers_append_or_overwrite(spark, tmp_path):
    for mode, expected_count in (("append", 1), ("append", 2), ("overwrite", 1)):
        files.write_id_list(keys(spark, " u1\r", "", None), tmp_path / "ids", mode)
        files.write_jsonl(keys(spark, "u1").toDF("user"), tmp_path / "lines", mode)
        assert (
            files.read_id_list(spark, tmp_path / "ids").collect()
            == [("u1",)] * expected_count
        )
        assert files.read_libraries(spark, tmp_path / "lines").count() == expected_count


def test_labeled_csv_excludes_ids_and_label_from_features(spark, tmp_path):
    df = create_literal_table(
        spark,
        [("91000000000000001", 3, 0.5, 1)],
        "user_id STRING, x INT, label DOUBLE, y INT",
    )
    files.write_csv(df, tmp_path)
    (row,) = files.read_labeled_csv(
        spark, tmp_path, df.schema, "label", ["user_id"]
    ).collect()
    assert row.asDict(recursive=True) == {
        "user_id": "91000000000000001",
        "features": {"x": 3, "y": 1},
        "label": 0.5,
    }


def test_cleaned_catalog_preserves_nested_fields(spark, odd_dir, tmp_path):
    cleaned_df = catalog.clean_game_catalog(spark, odd_dir, str(tmp_path))
    source_df = (
        Inputs(spark, odd_dir)
        .table("catalog_records")
        .join(cleaned_df, "line_no", "left_semi")
        .drop("line_no")
    )
    assert_same_rows(
        files.read_catalog(spark, tmp_path / "cleaned_records").select(
            *source_df.columns
        ),
        source_df,
    )
    for part in (tmp_path / "cleaned_records").glob("*/part-*"):
        for document in map(json.loads, part.read_bytes().splitlines()):
            assert list(document["details"]) == [str(document["appid"])]


def test_cli_imports_raw_files_and_exports_reports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda cores: spark)
    game = {"appid": 10, "name": "Alpha", "playtime_forever": 200}
    raw_inputs = {
        "libraries": [
            {
                "user": "u1",
                "ownedGames": {"response": {"game_count": 1, "games": [game]}},
            },
            {"user": "u2"},
        ],
        "catalog": [
            {
                "appid": 10,
                "schema": {"game": {}},
                "details": {"10": {"success": True, "data": {"required_age": 17}}},
            },
            {"appid": 10, "details": {"10": {"success": False}}},
        ],
        "app-list": [
            {
                "applist": {
                    "apps": {
                        "app": [
                            {"appid": 10, "name": "Old"},
                            {"appid": 10, "name": "Alpha"},
                        ]
                    }
                }
            }
        ],
        "app-ledger": [10],
        "blocked-apps": [20],
    }
    for name, documents in raw_inputs.items():
        (tmp_path / name).write_text("\n".join(map(json.dumps, documents)))
    data_dir = str(tmp_path / "data")
    cli.main(
        [
            "import",
            data_dir,
            *(
                arg
                for name in raw_inputs
                for arg in (f"--{name}", str(tmp_path / name))
            ),
        ]
    )

    assert libraries.user_usage_report(spark, data_dir).collect() == [
        (1, 1, 1.0, 200, 200.0, 3, 20)
    ]
    assert libraries.catalog_coverage(spark, data_dir).collect() == [
        (10, 1, 200, "valid")
    ]
    assert catalog.app_names(spark, data_dir).collect() == [(10, "Alpha", 2)]
    assert catalog.app_names(
        spark, data_dir, document=str(tmp_path / "app-list")
    ).collect() == [(10, "Alpha", 2)]
    assert catalog.incomplete_fetches(spark, data_dir).isEmpty()

    cli.main(
        [
            "sample_users",
            data_dir,
            "--draws",
            "2",
            "--out",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert to_sorted_rows(
        Store(spark, tmp_path / "out", "draw INT, user_id STRING", CSV).read()
    ) == [(1, "u1"), (2, "u1")]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(scratch.materialize(spark.range(3)))
    with scratch.temporary_tables(spark):
        inner_dir = get_table_dir(scratch.materialize(spark.range(3)))
        assert inner_dir.exists() and inner_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_large_partition_is_exported_as_multiple_csv_files(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS name")
    exported_df = publish(df, str(tmp_path / "export"), CSV)
    assert len(exported_df.inputFiles()) == 3
    assert to_sorted_rows(exported_df) == to_sorted_rows(df)
