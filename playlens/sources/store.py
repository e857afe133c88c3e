"""File-backed tables with atomic append and replace.

Each write is a regular Spark output in a numbered subfolder and is committed only once Spark adds the ``_SUCCESS``
marker, so readers never see partial output from a failed job. Data is never deleted: a replace only supersedes
earlier commits, whose files :meth:`Store.superseded` lists for use by a retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.operators.relational import keep_last
from playlens.sources.formats import PARQUET, TEXT_LINES, Format

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_FOLDER_PATTERN = re.compile(rf"(\d{{8,}})-(append|replace)-({_LABEL_PATTERN})")


class Commit(NamedTuple):
    number: int
    mode: str
    label: str
    path: str


class Store:
    """A table at ``path`` that supports one writer at a time.

    Existing data files in the folder form its initial contents. If ``path`` is a single file, the table is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: Format = PARQUET,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.format = file_format

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        active_commits = self._current()
        paths = [commit.path for commit in active_commits]
        if not active_commits or active_commits[0].mode == "append":
            paths += self._loose_files()
        return self.format.read(self.spark, paths, self.schema)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. The write is skipped if ``label`` is already committed, which makes retries idempotent."""
        self._commit(df, "append", label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from this same store."""
        self._commit(df, "replace", label)

    def written_as(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``."""
        paths = [
            commit.path for commit in self._commits(label) if commit.label == label
        ]
        return self.format.read(self.spark, paths, self.schema)

    def follow(
        self, source: Store, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``transform(df)`` exactly once per active commit in ``source``, resuming after an interruption."""
        processed_labels = {commit.label for commit in self._commits()}
        for commit in source._current():
            if commit.label not in processed_labels:
                self.append(transform(source.written_as(commit.label)), commit.label)

    def exists(self) -> bool:
        return any(self._glob(""))

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits(label))

    def superseded(self) -> list[str]:
        """List data files superseded by a later replace. Keep their folders and markers, which record commit labels."""
        superseded_commits = sorted(set(self._commits()) - set(self._current()))
        return [
            file
            for commit in superseded_commits
            for file in self._glob(f"{basename(commit.path)}/part-*")
        ]

    def _commit(self, df: DataFrame, mode: str, label: str | None) -> None:
        if label is None:
            label = uuid.uuid4().hex
        elif not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label consists of letters, digits and the characters _ . -, not {label!r}"
            )
        elif self.has(label):
            return
        self.format.write(df, f"{self.path}/{self._next_number():08d}-{mode}-{label}")

    def _next_number(self) -> int:
        return 1 + next((commit.number for commit in self._parse(self._glob("*"))), 0)

    def _commits(self, label: str = "*") -> Iterator[Commit]:
        """Iterate over successful commits, newest first."""
        return self._parse(
            marker.removesuffix("/_SUCCESS")
            for marker in self._glob(f"*-{label}/_SUCCESS")
        )

    def _current(self) -> list[Commit]:
        """Return the active commits (from the latest replace onward), oldest first."""
        active_commits = []
        for commit in self._commits():
            active_commits.insert(0, commit)
            if commit.mode == "replace":
                break
        return active_commits

    def _loose_files(self) -> list[str]:
        """List pre-existing data files outside any commit, or the table path itself if it is a single file."""
        paths = list(self._glob("*")) or list(self._glob("", files_only=True))
        return [
            path
            for path in paths
            if not re.match(rf"[_.]|{_COMMIT_FOLDER_PATTERN.pattern}$", basename(path))
        ]

    @staticmethod
    def _parse(folders: Iterable[str]) -> Iterator[Commit]:
        for folder in folders:
            if match := _COMMIT_FOLDER_PATTERN.fullmatch(basename(folder)):
                yield Commit(int(match[1]), match[2], match[3], folder)

    def _glob(self, pattern: str, files_only: bool = False) -> Iterator[str]:
        """Iterate over the paths matching ``pattern`` in descending order."""
        glob_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        statuses = (
            glob_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
                glob_path
            )
            or []
        )
        return (
            status.getPath().toString()
            for status in reversed(statuses)
            if not files_only or status.isFile()
        )


class KeyedStore(Store):
    """A merge-on-read table with one row per key, designed for small, frequent upserts.

    An upsert writes only the changed rows, and reads return the latest revision of each key. If ``compact_every`` is
    set, the table is compacted after that many upserts to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int | None = 32,
    ):
        super().__init__(spark, path, f"{schema}, revision BIGINT")
        self.keys = list(keys)
        self.compact_every = compact_every

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, restricted to the keys in ``matching`` if given."""
        df = super().read()
        if matching is not None:
            df = df.join(matching, self.keys, "left_semi")
        return keep_last(df, self.keys, "revision").drop("revision")

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update the rows in ``df``, which must not contain duplicate keys."""
        if label is not None and self.has(label):
            return
        if self.compact_every and len(self._current()) > self.compact_every:
            self.replace(self._stamped(self.read()))
        self.append(self._stamped(df), label)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("revision", F.lit(self._next_number()).cast("bigint"))


def compute_content_label(df: DataFrame) -> str:
    """Build a deterministic label from the row count and an order-independent checksum. Assumes distinct rows."""
    row_count, checksum = df.select(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*df.columns)))
    ).first()
    return f"rows-{row_count}-{checksum or 0}"


def open_text_store(spark: SparkSession, path: str) -> Store:
    """Open an ID list or ledger with one key per line, read as ``raw_line``."""
    return Store(spark, path, "raw_line STRING", TEXT_LINES)


def publish(df: DataFrame, path: str, file_format: Format = PARQUET) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    store = Store(df.sparkSession, path, df.schema, file_format)
    store.replace(df)
    return store.read()
