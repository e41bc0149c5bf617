"""Enrichment, deduplication and imputation of transfer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.functions import outcomes
from handover.model import (
    ERROR_LABEL_COLUMNS,
    SENDER_ODS_CODE,
    SENDER_SICBL_CODE,
    SENDER_ASID,
    SOURCE_ORDER_COLUMNS,
)
from handover.operators import rows
from handover.operators.code_book import CodeBook
from handover.operators.ordering import asof_join


def enrich(transfers: DataFrame, codes: CodeBook) -> DataFrame:
    """Derive the per-transfer columns used by the reports, so analyses stay consistent with them."""
    indicators = outcomes.on_time_conditions() | outcomes.late_conditions()
    return (
        transfers.transform(rows.with_hour_label)
        .transform(rows.with_status_flags)
        .transform(rows.with_sla_band)
        .transform(rows.with_indicators, indicators)
        .transform(codes.label)
        .select(
            "source_row",
            "file_date",
            "conversation_id",
            "date_time",
            "is_technical_failure",
            "is_unclassified_failure",
            "sla_band",
            *indicators,
            *ERROR_LABEL_COLUMNS.values(),
        )
    )


def deduplicate(transfers: DataFrame) -> DataFrame:
    """Keep the latest row per conversation, adding a `copies` count and `status_conflict` flag.

    Rows without a conversation ID can't be matched, so they are all kept and bypass the shuffle.
    """
    # Wrap the status in a struct so that min and max compare nulls instead of ignoring them.
    status = F.struct("status")
    conversations = (
        rows.filter_with_conversation_id(transfers)
        .groupBy("conversation_id")
        .agg(
            F.max_by(
                F.struct(*transfers.columns), F.struct(*SOURCE_ORDER_COLUMNS)
            ).alias("last"),
            F.count("*").alias("copies"),
            (F.min(status) != F.max(status)).alias("status_conflict"),
        )
        .select("last.*", "copies", "status_conflict")
    )
    rows_without_id = transfers.filter(~outcomes.has_conversation_id()).withColumns(
        {"copies": F.lit(1), "status_conflict": F.lit(False)}
    )
    return conversations.unionByName(rows_without_id)


def impute_sender_codes(transfers: DataFrame) -> DataFrame:
    """Impute missing sending practice codes from rows with the same sender ASID.

    The donor is the nearest earlier row with a code, falling back to the nearest later one.
    """
    join_columns = [SENDER_ASID, *SOURCE_ORDER_COLUMNS]
    rows_to_impute = transfers.filter(F.isnull(SENDER_ODS_CODE)).select(*join_columns)
    donors = transfers.dropna(subset=[SENDER_ASID, SENDER_ODS_CODE])
    donors = donors.select(*join_columns, SENDER_ODS_CODE, SENDER_SICBL_CODE)
    fill_kind = F.when(F.isnotnull("earlier"), "earlier").when(
        F.isnotnull("later"), "later"
    )
    donor = F.coalesce("earlier", "later")
    return asof_join(
        rows_to_impute, donors, on=[SENDER_ASID], order=SOURCE_ORDER_COLUMNS
    ).select(
        "source_row",
        SENDER_ASID,
        fill_kind.otherwise("unresolved").alias("fill_kind"),
        donor[SENDER_ODS_CODE].alias("practice_code"),
        donor[SENDER_SICBL_CODE].alias("location_code"),
        donor["source_row"].alias("donor_source_row"),
    )
