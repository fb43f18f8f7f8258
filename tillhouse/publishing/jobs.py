"""Jobs that build tables from the feeds in ``data_dir`` and publish them under ``output``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import timestamp_ntz_literal, require_naive_datetime
from tillhouse.operators.frames import row_counts, create_local_df
from tillhouse.plans.refresh import TABLES
from tillhouse.plans.silver import silver_details, silver_purchases
from tillhouse.publishing.buckets import BUCKETS, BucketedSilver
from tillhouse.publishing.releases import MAX_NULL_SHARE, Releases
from tillhouse.publishing.star import StarSchema
from tillhouse.schema import DEFAULT_AS_OF
from tillhouse.sources.storage import resolve_output_folder

_DEFAULT_LATE_FROM = "2025-06-01"
_ATTEMPT_SCHEMA = (
    "attempt int, table_name string, row_count long, null_invoices long, published boolean, "
    "visible_attempt int, visible_rows long"
)


@dataclass
class EarlyFeeds(Feeds):
    """The same views as ``Feeds``, filtered to rows received before ``late_from``."""

    late_from: date | str = _DEFAULT_LATE_FROM

    def table(self, name: str) -> DataFrame:
        on_time = col("received_at") < timestamp_ntz_literal(
            require_naive_datetime(self.late_from)
        )
        return super().table(name).where(on_time)


def gold_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    late_from: date | str = _DEFAULT_LATE_FROM,
) -> DataFrame:
    """Load a star schema with stable surrogate keys for date, customer, product and seller.

    A new schema gets an initial load of the rows received before ``late_from``. Every run then
    loads the full feeds, appending only new fact rows unless a previously loaded row has changed.
    Returns the fact table joined to its dimensions, with open order ages as of ``as_of``.
    """
    star = StarSchema(spark, f"{resolve_output_folder(spark, output)}/star")
    initial_feeds = (
        [] if star.exists() else [EarlyFeeds(spark, data_dir, as_of, late_from)]
    )
    for feeds in (*initial_feeds, Feeds(spark, data_dir, as_of)):
        star.load(feeds.purchases, feeds.details)
    return star.read(as_of)


def bucketed_silver_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    buckets: int = BUCKETS,
    prefix: str = "bucketed_silver",
) -> DataFrame:
    """Publish both silver tables with matching bucketing, so they join without a shuffle.

    They are registered as ``<prefix>_purchases`` and ``<prefix>_details`` in the session catalog.
    Returns each invoice's bucket and its row counts in both tables and in their join.
    """
    feeds = Feeds(spark, data_dir, as_of)
    tables = BucketedSilver(spark, resolve_output_folder(spark, output), prefix)
    silver_dfs = silver_purchases(feeds.raw_purchases, as_of), silver_details(
        feeds.raw_details
    )
    tables.publish(*silver_dfs, buckets)
    return tables.invoice_counts()


def audited_publication(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    max_null_share: float = MAX_NULL_SHARE,
    late_from: date | str = _DEFAULT_LATE_FROM,
) -> DataFrame:
    """Run three write-audit-publish attempts and report what readers see after each.

    The first loads the files received before ``late_from``. The second loads all files but allows
    no null invoices, so it fails on real feeds. The third loads all files with ``max_null_share``.
    For a single attempt, use ``Releases.attempt`` or ``tillhouse refresh --publish``.
    """
    releases = Releases(spark, f"{resolve_output_folder(spark, output)}/releases")
    early = EarlyFeeds(spark, data_dir, as_of, late_from)
    full = Feeds(spark, data_dir, as_of)
    report = []
    for feeds, null_threshold in (
        (early, max_null_share),
        (full, 0),
        (full, max_null_share),
    ):
        attempt = releases.attempt(feeds.raw_inputs, as_of, null_threshold)
        visible = dict.fromkeys(TABLES, (None, None))
        if release := releases.current():
            counts = row_counts(
                {name: release.table(name) for name in TABLES}
            ).collect()
            visible = {name: (release.attempt, count) for name, count in counts}
        report += [
            (
                attempt.number,
                name,
                *attempt.counts[name],
                attempt.passed,
                *visible[name],
            )
            for name in TABLES
        ]
    return create_local_df(spark, report, _ATTEMPT_SCHEMA)
