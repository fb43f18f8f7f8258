"""Write-audit-publish: atomically publish the five tables of a refresh.

Each attempt writes its tables to a new staging folder and collects row counts during the write.
If the audit passes, an empty marker file makes the attempt the current release. Nothing is
overwritten, so in-flight reads can finish on an old release and a crashed attempt needs no
cleanup. A bad release is rolled back with another marker, which points readers to the previous
release. Set a retention policy on the folders of old attempts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import require_date
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.counting import CountingWriter, TableCounts
from tillhouse.plans.refresh import TABLES, RawInputs, run_pipeline
from tillhouse.sources.storage import (
    create_folder,
    create_marker,
    list_names,
    overwrite_table,
    path_exists,
    read_table,
)

log = logging.getLogger(__name__)

MAX_NULL_SHARE = 0.05

_AUDIT_SCHEMA = (
    "table_name string, row_count long, null_invoices long, broken_rules array<string>"
)


@dataclass(frozen=True)
class Release:
    """The tables of one attempt. Read related tables from one release for a consistent snapshot."""

    spark: SparkSession
    attempt: int
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of the five refresh tables or one of the two file reports."""
        return read_table(self.spark, f"{self.folder}/{name}")


@dataclass(frozen=True)
class Attempt:
    """The audit result of an attempt: counts and rule violations per table."""

    number: int
    counts: dict[str, TableCounts]
    broken_rules: dict[str, list[str]]

    @property
    def passed(self) -> bool:
        """Whether every table passed all audit rules."""
        return not any(self.broken_rules.values())


@dataclass(frozen=True)
class Releases:
    """Manages the attempts, audit results and release markers under ``root``."""

    spark: SparkSession
    root: str

    def current(self) -> Release | None:
        """Return the latest published release that has not been withdrawn, if any."""
        active_attempts = self._standing()
        return self._release(active_attempts[-1]) if active_attempts else None

    def withdraw(self, attempt: int) -> Release | None:
        """Atomically roll back a published attempt and return the current release.

        This is idempotent, and files are retained so in-flight reads can finish. Raises
        ``FileNotFoundError`` if readers would fall back to a release with missing tables.
        """
        if attempt not in self._marked("published"):
            raise ValueError(f"attempt {attempt} under {self.root} was never published")
        active_attempts = self._standing()
        if attempt in active_attempts:
            if attempt == active_attempts[-1] and len(active_attempts) > 1:
                folder = self._release(active_attempts[-2]).folder
                if not all(
                    path_exists(self.spark, f"{folder}/{name}") for name in TABLES
                ):
                    raise FileNotFoundError(
                        f"the earlier release in {folder} is no longer whole"
                    )
            create_marker(self.spark, f"{self.root}/withdrawn/{attempt:010d}")
            log.warning("withdrew attempt %d", attempt)
        return self.current()

    def audits(self) -> DataFrame:
        """Return the counts and rule violations of every ``attempt`` that was audited."""
        return read_table(
            self.spark, f"{self.root}/audits", f"{_AUDIT_SCHEMA}, attempt int"
        )

    def attempt(
        self,
        inputs: RawInputs,
        as_of: date | str,
        max_null_share: float = MAX_NULL_SHARE,
        max_shrink: float = 1,
    ) -> Attempt:
        """Rebuild all layers in a staging folder, save the audit, and publish if it passes.

        A table fails if it is empty or its fraction of null invoices exceeds ``max_null_share``.
        It also fails if its row count drops from the current release by more than the fraction
        ``max_shrink``, as happens when a landing folder is incomplete. Baseline row counts come
        from the stored audit.
        """
        as_of = require_date(as_of)
        for threshold in (max_null_share, max_shrink):
            if not 0 <= threshold <= 1:
                raise ValueError(f"expected a share from 0 to 1, got {threshold}")
        min_rows = self._least_rows(max_shrink)
        previous_attempts = list_names(self.spark, f"{self.root}/attempts")
        release = self._release(
            int(previous_attempts[-1]) + 1 if previous_attempts else 1
        )
        create_folder(self.spark, release.folder)

        writer = CountingWriter()
        run_pipeline(self.spark, inputs, release.folder, as_of, write=writer)
        violations = {
            name: broken_rules(
                writer.counts[name], max_null_share, min_rows.get(name, 0)
            )
            for name in TABLES
        }
        attempt = Attempt(release.attempt, writer.counts, violations)
        self._store_audit(attempt)
        if attempt.passed:
            create_marker(self.spark, f"{self.root}/published/{attempt.number:010d}")
            log.info("published attempt %d", attempt.number)
        else:
            log.warning("attempt %d was not published: %s", attempt.number, violations)
        return attempt

    def _marked(self, state: str) -> set[int]:
        return set(map(int, list_names(self.spark, f"{self.root}/{state}")))

    def _standing(self) -> list[int]:
        return sorted(self._marked("published") - self._marked("withdrawn"))

    def _least_rows(self, max_shrink: float) -> dict[str, Fraction]:
        current = self.current()
        min_ratio = 1 - Fraction(str(max_shrink))
        if not current or not min_ratio:
            return {}
        audit = read_table(
            self.spark, f"{self.root}/audits/attempt={current.attempt}", _AUDIT_SCHEMA
        )
        return {row.table_name: min_ratio * row.row_count for row in audit.collect()}

    def _release(self, attempt: int) -> Release:
        return Release(self.spark, attempt, f"{self.root}/attempts/{attempt:010d}")

    def _store_audit(self, attempt: Attempt) -> None:
        rows = (
            (name, *attempt.counts[name], attempt.broken_rules[name]) for name in TABLES
        )
        audit = create_local_df(self.spark, rows, _AUDIT_SCHEMA)
        overwrite_table(audit, f"{self.root}/audits/attempt={attempt.number}")


def broken_rules(
    counts: TableCounts, max_null_share: float, min_rows: Fraction | int = 0
) -> list[str]:
    """Return the names of the rules a table violates. A value exactly at a threshold passes."""
    max_nulls = Fraction(str(max_null_share)) * counts.row_count
    rules = {
        "empty": counts.row_count == 0,
        "null_invoices": counts.null_invoices > max_nulls,
        "shrunk": counts.row_count < min_rows,
    }
    return [rule for rule, is_violated in rules.items() if is_violated]
