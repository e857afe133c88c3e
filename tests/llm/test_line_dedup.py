from __future__ import annotations

import random

import pytest

from playlens.llm.line_dedup import dedup_lines
from tests.llm.support import (
    to_multiset,
    documents,
    collect_in_corpus_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import settings


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (pos for pos, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_deduplicate(
    ordered_docs: list[tuple], max_edits: int, min_chars: int
) -> dict[tuple, tuple]:
    seen, results = set(), {}
    for doc_id, text in ordered_docs:
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            matches = (
                is_within_edit_distance(
                    line,
                    seen_line,
                    max_edits * (min(len(line), len(seen_line)) >= min_chars),
                )
                for seen_line in seen
            )
            if not split_words(line) or not any(matches):
                retained_lines.append(line)
            if split_words(line):
                seen.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 10), (1, 10), (1, 1), (2, 5)])
def test_dedup_lines_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits + min_chars)
    lengths = [1, 2, 9, 10, 15, 16, 17, 31, 32] + [47, 48, 63, 64, 200] * (
        max_edits < 2
    )
    base_lines = ["".join(rng.choices("abé ", k=length)) for length in lengths]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines)) for _ in range(6)
            ),
        )
        for doc_id in range(90)
    ]
    rows += [
        row for row in make_edge_case_rows() if max_edits < 2 or len(row[1] or "") < 50
    ]
    docs = documents(spark, rows)
    expected = brute_force_deduplicate(
        collect_in_corpus_order(docs), max_edits, min_chars
    )
    deduped_df = dedup_lines(docs, max_edits, min_chars)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_removed"]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    ) == to_multiset(expected[r[:2]] for r in rows)


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = generate_text(1, 50_000)
    many_lines = "\n".join(f"{number} and again {number}" for number in range(30_000))
    rows = [
        (1, long_line),
        (2, f"new\n\n{long_line[:77_777]}X{long_line[77_777:]}\n"),
        (3, f"{many_lines}\n{many_lines}"),
    ]
    actual = dedup_lines(documents(spark, rows)).select("doc_id", "text").collect()
    assert dict(actual) == {1: long_line, 2: "new\n\n", 3: many_lines}


def test_removes_near_duplicates_of_removed_lines(spark):
    rows = [
        (1, "the line aa"),
        (2, "the line ab"),
        (3, "the line bb"),
        (4, "the line cc"),
    ]
    assert [
        row.n_removed
        for row in dedup_lines(documents(spark, rows)).orderBy("doc_id").collect()
    ] == [0, 1, 1, 0]


def test_heavily_duplicated_row_triggers_skew_join(spark):
    boilerplate = generate_text(0, 30)
    docs = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        f"if(id % 3 = 0, '{boilerplate}', string(id)) AS text",
        "sha2(string(id), 256) AS url",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        deduped_df = dedup_lines(docs, max_edits=0)
        assert deduped_df.toArrow()["text"].to_pylist().count(boilerplate) == 10_000
    assert "skew=true" in deduped_df._jdf.queryExecution().executedPlan().toString()
