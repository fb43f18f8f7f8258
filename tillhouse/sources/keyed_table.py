"""A merge-on-read Parquet table with atomic upserts and deletes by key.

Parquet files are immutable, and rewriting a large table for a few keys is too expensive. The table
is therefore stored as a full snapshot plus later patches, and reads use the latest patch for each
key. Each version is written to its own folder and becomes visible only once its commit marker
exists, so a failed write leaves the last committed version readable.

Concurrent writers are not supported. Old versions are never deleted because readers may still be
using them; leave cleanup to the storage retention policy.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sieves import bloom_anti_join
from tillhouse.operators.skipping import cluster_by_key, build_key_filter
from tillhouse.session import is_broadcastable
from tillhouse.sources.storage import Materializer, create_marker, list_names

_SNAPSHOT, _PATCH = "snapshot", "patch"
_VERSION, _REMOVED = "_version", "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``path``. ``key`` must be non-null but need not be unique.

    Set ``in_key_order`` for tables that have few rows per key and are queried with ``read_near``.
    """

    spark: SparkSession
    path: str
    key: str
    max_patches: int = 24
    in_key_order: bool = False

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions())

    def has_version(self, label: str) -> bool:
        """Return whether a write with ``label`` has been committed, so a replay can skip it."""
        return any(version.endswith(f"-{label}") for version in self._versions())

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the latest committed version, pushing ``where`` down to the snapshot scan."""
        snapshot, patches, num_patches = self._scans()
        if where is None:
            return self._resolve(snapshot, patches, num_patches)
        return self._resolve(snapshot.where(where), patches, num_patches).where(where)

    def read_near(self, keys: DataFrame, store: Materializer) -> DataFrame:
        """Read a superset of the current rows for ``keys``, pruning most others in large tables."""
        snapshot, patches, num_patches = self._scans()
        if not is_broadcastable(union_feeds(snapshot, patches)):
            snapshot, patches = map(
                build_key_filter(keys, self.key, store), (snapshot, patches)
            )
        return self._resolve(snapshot, patches, num_patches)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table by committing ``rows`` as a new snapshot."""
        self._commit(rows, _SNAPSHOT, self._next_number(), label)

    def patch(
        self, rows: DataFrame, removed_keys: DataFrame | None = None, label: str = ""
    ) -> None:
        """Upsert ``rows``, replacing all rows for their keys, and delete other ``removed_keys``.

        Only the changes are written. Once there are more than ``max_patches`` patches, they are
        compacted into a new snapshot to keep reads fast.
        """
        if not self.exists():
            self.replace(rows, label)
            return
        version_num = self._next_number()
        patch = rows.withColumns(_patch_columns(version_num, removed=False))
        if removed_keys is not None:
            tombstones = removed_keys.select(self.key)
            patch = union_feeds(
                patch, tombstones.withColumns(_patch_columns(version_num, removed=True))
            )
        self._commit(patch, _PATCH, version_num, label)
        if len(self._current_versions()[1:]) > self.max_patches:
            self.replace(self.read())

    def _scans(self) -> tuple[DataFrame, DataFrame, int]:
        """Return the latest snapshot, the rows of all later patches, and the patch count."""
        folders = list(map(self._folder, self._current_versions()))
        if not folders:
            raise FileNotFoundError(f"{self.path} has no complete version")
        snapshot = self.spark.read.parquet(folders[0])
        patches = snapshot.limit(0).withColumns(_patch_columns(0, removed=False))
        if len(folders) > 1:
            patches = self.spark.read.schema(patches.schema).parquet(*folders[1:])
        return snapshot, patches, len(folders) - 1

    def _resolve(
        self, snapshot: DataFrame, patches: DataFrame, num_patches: int
    ) -> DataFrame:
        if not num_patches:
            return snapshot
        patched_keys = patches.select(self.key).distinct()
        unchanged = bloom_anti_join(snapshot, patched_keys, self.key)
        if num_patches > 1:
            latest_versions = patches.groupBy(self.key).agg(
                F.max(_VERSION).alias("_newest")
            )
            is_latest = col(_VERSION) == col("_newest")
            patches = join_lookup(patches, latest_versions, self.key).where(is_latest)
        return union_feeds(unchanged, patches.where(~col(_REMOVED))).select(
            *snapshot.columns
        )

    def _commit(self, rows: DataFrame, kind: str, version_num: int, label: str) -> None:
        version = f"{version_num:010d}-{kind}-{uuid.uuid4().hex}" + (
            label and f"-{label}"
        )
        output = cluster_by_key(rows, self.key) if self.in_key_order else rows
        output.write.parquet(self._folder(version))
        create_marker(self.spark, f"{self.path}/_commits/{version}")

    def _folder(self, version: str) -> str:
        return f"{self.path}/{version}"

    def _versions(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_commits")

    def _next_number(self) -> int:
        versions = self._versions()
        return int(versions[-1].split("-")[0]) + 1 if versions else 0

    def _current_versions(self) -> list[str]:
        """Return the version names of the latest snapshot and all later patches."""
        versions = self._versions()
        snapshot_indices = [
            i for i, name in enumerate(versions) if f"-{_SNAPSHOT}-" in name
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []


def _patch_columns(version_num: int, removed: bool) -> dict:
    return {_VERSION: lit(version_num).cast("long"), _REMOVED: lit(removed)}
