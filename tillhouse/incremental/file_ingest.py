"""Incremental, exactly-once ingestion of detail files into bronze, deduplicated by content."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.bronze import build_bronze_details
from tillhouse.sources.copies import compute_file_digests, find_original_files
from tillhouse.sources.landing import DETAIL_FILES, OK, parse_file_texts
from tillhouse.sources.storage import (
    create_marker,
    list_names,
    materialize,
    overwrite_table,
)

LOADED = "loaded"
DUPLICATE = "duplicate"
REJECTED = "rejected"
_MANIFEST_SCHEMA = "file_path string, digest string, status string, duplicate_of string, rows_loaded long"


@dataclass(frozen=True)
class DetailLoader:
    """Maintains a bronze details table and a manifest of its input files under ``root``.

    Load n writes its rows and manifest entries to ``load=n`` directories, then commits both with
    a marker file. A load that fails before writing the marker is retried with the same number,
    which overwrites its partial output.
    """

    spark: SparkSession
    root: str

    def manifest(self) -> DataFrame:
        """Return each committed file with its status: ``loaded``, ``duplicate`` or ``rejected``."""
        paths = [
            self._folder("manifest", number) for number in range(self._finished_loads())
        ]
        if not paths:
            return self.spark.createDataFrame([], _MANIFEST_SCHEMA).limit(0)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*paths)

    def bronze(self) -> DataFrame:
        """Read the bronze rows of all committed loads."""
        load_numbers = range(self._finished_loads())
        return self.spark.read.parquet(
            *(self._folder("bronze_details", n) for n in load_numbers)
        )

    def load(self, raw_files: DataFrame) -> None:
        """Load the files that are not yet in the manifest. Write no output if there are none."""
        load_number = self._finished_loads()
        manifest = self.manifest()
        new_paths = materialize(
            raw_files.select("file_path").join(manifest, "file_path", "left_anti")
        )
        min_path, max_path = new_paths.agg(
            F.min("file_path"), F.max("file_path")
        ).first()
        if min_path is None:
            return
        # When paths sort in batch order, this range filter lets the scan skip older file contents.
        in_range = raw_files.where(col("file_path").between(min_path, max_path))
        new_files = (
            in_range.join(new_paths, "file_path", "left_semi")
            if load_number
            else raw_files
        )

        entries = overwrite_table(
            _build_manifest_entries(new_files, manifest),
            self._folder("manifest", load_number),
        )
        loaded_paths = entries.where(col("status") == LOADED).select("file_path")
        parsed_files = parse_file_texts(
            in_range.join(loaded_paths, "file_path", "left_semi"), DETAIL_FILES
        )
        overwrite_table(
            build_bronze_details(parsed_files),
            self._folder("bronze_details", load_number),
        )
        create_marker(self.spark, f"{self.root}/_finished/{load_number}")

    def _folder(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/load={number}"

    def _finished_loads(self) -> int:
        return len(list_names(self.spark, f"{self.root}/_finished"))


def _build_manifest_entries(new_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build manifest entries that classify new files as loaded, duplicate or rejected."""
    file_digests = materialize(compute_file_digests(new_files, DETAIL_FILES))
    # Previously loaded files get a null received_at, so they sort first and remain the originals.
    loaded_files = manifest.where(col("status") == LOADED).select("file_path", "digest")
    originals = find_original_files(union_feeds(loaded_files, file_digests))
    status_rules = [
        (REJECTED, col("status") != OK),
        (DUPLICATE, col("original") != col("file_path")),
    ]
    status = first_matching_label(status_rules, default=LOADED)
    return join_lookup(file_digests, originals, "digest").select(
        "file_path",
        "digest",
        status.alias("status"),
        when(status == DUPLICATE, col("original")).alias("duplicate_of"),
        when(status == LOADED, col("record_count")).otherwise(0).alias("rows_loaded"),
    )
