"""Curated tables built from a data directory and written under `root` (default: scratch)."""

from pyspark.sql import DataFrame, SparkSession

from handover.curation.latest_state import LatestStateTable
from handover.curation.pathway_totals import PathwayTotals
from handover.curation.practices import PracticeDirectory, attribute_history
from handover.curation.revisions import revision_history
from handover.curation.transfers import deduplicate, enrich, impute_sender_codes
from handover.sinks.parquet_tables import publish_by_day, publish_table
from handover.sources.tables import Tables
from handover.storage.scratch import new_scratch_uri


def enrich_transfers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each transfer's hour, flags, SLA band, indicators and error labels, by day."""
    tables = Tables(spark, data_dir)
    enriched = enrich(tables.transfers, tables.code_book)
    return publish_by_day(
        enriched, root or new_scratch_uri(spark, "curated"), "enriched_transfers"
    )


def deduplicate_transfers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one full row per conversation; return its outcome, copy count and conflict flag."""
    deduplicated = deduplicate(Tables(spark, data_dir).transfers)
    return publish_table(
        deduplicated, root or new_scratch_uri(spark, "curated"), "conversations"
    ).select(
        "source_row",
        "conversation_id",
        "file_date",
        "status",
        "failure_reason",
        "sla_duration",
        "copies",
        "status_conflict",
    )


def fill_missing_sender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the sending practice for transfers where it is missing."""
    return impute_sender_codes(Tables(spark, data_dir).transfers)


def merge_latest_transfer_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge early transfers, then settled transfers, into the latest state per conversation."""
    tables = Tables(spark, data_dir)
    state_table = LatestStateTable(
        spark, root or new_scratch_uri(spark, "latest-state")
    )
    state_table.merge(tables.early_transfers, settled=False)
    state_table.merge(tables.transfers, settled=True)
    return state_table.read()


def incremental_pathway_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write monthly pathway totals, then update them incrementally for redelivered days."""
    tables = Tables(spark, data_dir)
    totals = PathwayTotals(spark, root or new_scratch_uri(spark, "pathway-totals"))
    totals.apply(tables.transfers)
    totals.apply(tables.redelivered_transfers)
    return totals.read()


def practice_directory_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the practice directory by upserting one month at a time."""
    directory = PracticeDirectory(
        spark, root or new_scratch_uri(spark, "practice-directory")
    )
    directory.merge(Tables(spark, data_dir).transfers)
    return directory.read()


def practice_attribute_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each practice's name and location."""
    history = attribute_history(Tables(spark, data_dir).transfers)
    return publish_table(
        history, root or new_scratch_uri(spark, "curated"), "practice_history"
    )


def report_revision_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every version of the monthly integration metrics, as restated by redeliveries."""
    tables = Tables(spark, data_dir)
    history = revision_history(tables.transfers, tables.redelivered_transfers)
    return publish_table(
        history, root or new_scratch_uri(spark, "curated"), "report_revisions"
    )
