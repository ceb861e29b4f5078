"""A Parquet table with atomic, idempotent batch writes.

Each batch is written to its own folder and becomes visible once a commit marker references it.
A failed write leaves an uncommitted folder that readers ignore, and a replayed batch is detected
and skipped. Files are never overwritten or deleted, so concurrent reads are safe;
`unused_folders` lists what a retention job may delete. Only one writer at a time is supported.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from citytally.sources.filesystem import FileSystemClient

MAX_UNCOMPACTED_FOLDERS = 16


class _Commit(NamedTuple):
    """A committed data folder covering versions `since` through `version`, inclusive."""

    version: int
    since: int
    batch: str
    folder: str


def _hash_batch_name(batch_name: str) -> str:
    return sha256(batch_name.encode()).hexdigest()[:32]


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later commit."""
    active: list[_Commit] = []
    for commit in commits:
        while active and active[-1].version >= commit.since:
            active.pop()
        active.append(commit)
    return active


class StoredTable:
    """A merge-on-read table written in named batches.

    `merge` reduces rows to one per key, for example by summing counts or keeping the latest
    version, and must accept its own output as part of its input. It is applied to each batch on
    write and across batches on read, so the cost of an upsert depends on the batch size, not the
    table size. When active folders exceed `max_open_folders`, recent ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        max_open_folders: int = MAX_UNCOMPACTED_FOLDERS,
    ):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._path = path
        self._schema = schema
        self._merge = merge
        self._max_open_folders = max_open_folders

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return _hash_batch_name(batch_name) in {
            commit.batch for commit in self._commits()
        }

    def add(self, df: DataFrame, batch_name: str) -> DataFrame:
        """Merge a batch into the table, unless `batch_name` is already committed.

        Returns all rows in the folder that now contains the batch.
        """
        commits = self._commits()
        target = {commit.batch: commit for commit in commits}.get(
            _hash_batch_name(batch_name)
        )
        if not target:
            commits.append(target := self._commit(df, batch_name, len(commits)))
        if len(_get_active_commits(commits)) > self._max_open_folders:
            commits.append(self._compact_newest(commits))
        matches = (
            c
            for c in _get_active_commits(commits)
            if c.since <= target.version <= c.version
        )
        return self._rows_of(list(matches))

    def replace(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Replace the table's contents with `df`, unless `batch_name` is already committed."""
        commits = self._commits()
        if batch_name is None or _hash_batch_name(batch_name) not in {
            c.batch for c in commits
        }:
            self._commit(df, batch_name, len(commits), since=0)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        commits = _get_active_commits(self._commits())
        df = self._rows_of(commits)
        return self._merge(df) if len(commits) > 1 else df

    def compact(self) -> None:
        """Compact the table into a single folder so that reads can skip the merge."""
        self.replace(self._rows_of(_get_active_commits(self._commits())))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. Call only while no writer is running."""
        in_use = {commit.folder for commit in _get_active_commits(self._commits())}
        folders = self._files.names(f"{self._path}/data")
        return [
            f"{self._path}/data/{folder}" for folder in folders if folder not in in_use
        ]

    def _commits(self) -> list[_Commit]:
        markers = (
            name.split("-") for name in self._files.names(f"{self._path}/commits")
        )
        return [
            _Commit(int(version), int(since), *names)
            for version, since, *names in markers
        ]

    def _rows_of(self, commits: Sequence[_Commit]) -> DataFrame:
        folders = [f"{self._path}/data/{commit.folder}" for commit in commits]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _commit(
        self,
        df: DataFrame,
        batch_name: str | None,
        version: int,
        since: int | None = None,
    ) -> _Commit:
        folder = f"{version:010d}_{uuid4().hex}"
        self._merge(df).write.parquet(f"{self._path}/data/{folder}")
        batch_hash = _hash_batch_name(folder if batch_name is None else batch_name)
        commit = _Commit(
            version, version if since is None else since, batch_hash, folder
        )
        marker = f"{version:010d}-{commit.since:010d}-{batch_hash}-{folder}"
        self._files.create_marker(f"{self._path}/commits/{marker}")
        return commit

    def _compact_newest(self, commits: Sequence[_Commit]) -> _Commit:
        """Compact recent folders, skipping old ones larger than all newer folders combined."""
        active = _get_active_commits(commits)
        sizes = [
            self._files.size(f"{self._path}/data/{commit.folder}") for commit in active
        ]
        start = 0
        while start < len(active) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        recent_df = self._rows_of(active[start:])
        return self._commit(recent_df, None, len(commits), since=active[start].since)
