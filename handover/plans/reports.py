"""Definitions of the four reports: their transformations, column headings and sort orders."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from handover.functions.outcomes import is_technical_failure
from handover.model import (
    ERROR_LABEL_COLUMNS,
    PATHWAY_COLUMNS,
    REQUESTER_ODS_CODE,
    REQUESTER_ATTRIBUTES,
    SOURCE_ORDER_COLUMNS,
)
from handover.operators import aggregates, rows
from handover.operators.code_book import DEFAULT_CODE_BOOK, CodeBook
from handover.operators.ordering import Descending, SortOrder, sort_columns
from handover.operators.shares import with_share


@dataclass(frozen=True)
class Report:
    """Definition of a report that the jobs can publish. Create an instance to add a custom report.

    `build` transforms transfers into report rows, and `headings` selects and renames the output
    columns. Rows are sorted by `order`, then by `tie_breakers` to make the output deterministic.
    Set `in_parts` if the row count scales with the input: the report is then always written as a
    directory of ordered part files, never as a single file.
    """

    name: str
    build: Callable[[DataFrame, CodeBook], DataFrame]
    headings: Mapping[str, str]
    order: SortOrder
    tie_breakers: SortOrder = ()
    in_parts: bool = False

    @property
    def full_order(self) -> SortOrder:
        """The sort order of the published file, including tie-breakers."""
        return (*self.order, *self.tie_breakers)

    @property
    def shows_error_codes(self) -> bool:
        """Whether the report has error label columns and therefore needs a code book."""
        return any(label in self.headings for label in ERROR_LABEL_COLUMNS.values())

    def table(
        self, transfers: DataFrame, codes: CodeBook = DEFAULT_CODE_BOOK
    ) -> DataFrame:
        """Build the report, sort it and rename its columns to the published headings."""
        sorted_df = self.build(transfers, codes).orderBy(*sort_columns(self.full_order))
        return rows.select_and_rename(sorted_df, self.headings)


def build_pathway_outcomes(
    transfers: DataFrame, codes: CodeBook = DEFAULT_CODE_BOOK
) -> DataFrame:
    """Count transfers by supplier pathway, outcome and set of error codes, with percentages.

    The percentage denominators reuse the shuffle of the counts, so transfers are scanned once.
    """
    return codes.label_sets(
        with_outcome_shares(aggregates.count_by_code_sets(transfers))
    )


def with_outcome_shares(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add each outcome's share of all transfers, of all technical failures and of its pathway.

    With `keys`, the rows that agree on them are a report of their own.
    """
    count_col = "number_of_transfers"
    return (
        counts.transform(with_share, count_col, "pct_of_transfers", group_cols)
        .transform(
            with_share,
            count_col,
            "pct_of_technical_failures",
            group_cols,
            is_technical_failure(),
        )
        .transform(
            with_share,
            count_col,
            "pct_of_supplier_pathway",
            (*group_cols, *PATHWAY_COLUMNS),
        )
    )


def build_failure_details(
    transfers: DataFrame, codes: CodeBook = DEFAULT_CODE_BOOK
) -> DataFrame:
    """Return every technical or unclassified failure, with its error codes formatted as labels."""
    return codes.label(rows.failed(transfers)).select(
        *SOURCE_ORDER_COLUMNS, *FAILURE_DETAILS.headings
    )


def build_integration_times(transfers: DataFrame) -> DataFrame:
    """Count each requesting practice's received records by integration time bucket.

    A practice's name and location come from its first received transfer. The buckets may not sum
    to the total, because an on-time transfer without a duration falls into none of them.
    """
    return rollup_integration_variants(count_integration_variants(transfers))


def count_integration_variants(transfers: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the partial counts for `build_integration_times`, additive across `group_cols`."""
    all_group_cols = [*group_cols, REQUESTER_ODS_CODE, *REQUESTER_ATTRIBUTES]
    count_exprs = aggregates.integration_count_exprs()
    return aggregates.count_variants(
        rows.received(transfers), all_group_cols, count_exprs
    )


def rollup_integration_variants(
    partial_counts: DataFrame, *group_cols: str
) -> DataFrame:
    """Roll up the partial counts for `build_integration_times` into one report per group."""
    total_col, *bucket_cols = count_cols = list(aggregates.integration_count_exprs())
    totals_df = (
        aggregates.rollup_variants(
            partial_counts,
            [*group_cols, REQUESTER_ODS_CODE],
            REQUESTER_ATTRIBUTES,
            count_cols,
        )
        .select(*group_cols, *REQUESTER_ATTRIBUTES, REQUESTER_ODS_CODE, *count_cols)
        .toDF(
            *group_cols,
            "location_name",
            "location_code",
            "practice_name",
            "practice_code",
            *count_cols
        )
    )
    return aggregates.with_percentages(totals_df, bucket_cols, total_col)


# Report names and headings are part of the published format that downstream consumers depend on.
PATHWAY_OUTCOMES = Report(
    name="TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY",
    build=build_pathway_outcomes,
    headings={
        "requesting_supplier": "requesting supplier",
        "sending_supplier": "sending supplier",
        "status": "status",
        "failure_reason": "failure reason",
        "unique_final_errors": "unique final errors",
        "unique_sender_errors": "unique sender errors",
        "unique_intermediate_errors": "unique intermediate errors",
        "number_of_transfers": "number of transfers",
        "pct_of_transfers": "% of transfers",
        "pct_of_technical_failures": "% of technical failures",
        "pct_of_supplier_pathway": "% of supplier pathway",
    },
    order=(Descending("number_of_transfers"), *PATHWAY_COLUMNS, "status"),
    tie_breakers=("failure_reason", *ERROR_LABEL_COLUMNS.values()),
)

FAILURE_DETAILS = Report(
    name="TRANSFER_LEVEL_TECHNICAL_FAILURES",
    build=build_failure_details,
    headings={
        "sending_practice_asid": "sending practice ASID",
        "sending_supplier": "sending supplier",
        "sending_practice_ods_code": "sending practice ODS code",
        "sending_practice_sicbl_ods_code": "sending practice Sub ICB Location ODS code",
        "requesting_practice_asid": "requesting practice ASID",
        "requesting_supplier": "requesting supplier",
        "requesting_practice_ods_code": "requesting practice ODS code",
        "requesting_practice_sicbl_ods_code": "requesting practice Sub ICB Location ODS code",
        "conversation_id": "conversation ID",
        "date_requested": "date requested",
        "status": "status",
        "failure_reason": "failure reason",
        "unique_final_errors": "unique final errors",
        "unique_sender_errors": "unique sender errors",
        "unique_intermediate_errors": "unique intermediate errors",
    },
    order=SOURCE_ORDER_COLUMNS,
    in_parts=True,
)

INTEGRATION_TIMES = Report(
    name="SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES",
    build=lambda transfers, _codes: build_integration_times(transfers),
    headings={
        "location_name": "Sub ICB Location name",
        "location_code": "Sub ICB Location ODS",
        "practice_name": "Requesting practice name",
        "practice_code": "Requesting practice ODS",
        "transfers_received": "GP2GP Transfers received",
        "integrated_within_3_days": "Integrated within 3 days",
        "integrated_within_3_days_pct": "Integrated within 3 days - %",
        "integrated_within_8_days": "Integrated within 8 days",
        "integrated_within_8_days_pct": "Integrated within 8 days - %",
        "not_integrated_within_8_days": (
            "Not integrated within 8 days (integrated late + not integrated)"
        ),
        "not_integrated_within_8_days_pct": (
            "Not integrated within 8 days (integrated late + not integrated) - %"
        ),
        "integrated_late": "Integrated late",
        "integrated_late_pct": "Integrated late - %",
        "not_integrated_within_14_days": "Not integrated within 14 days",
        "not_integrated_within_14_days_pct": "Not integrated within 14 days - %",
    },
    order=("location_name", "practice_name"),
    tie_breakers=("practice_code",),
)

HOURLY_VOLUMES = Report(
    name="TRANSFER_DETAILS_BY_HOUR",
    build=lambda transfers, _codes: aggregates.count_by_hour(transfers),
    headings={
        "date_time": "Date/Time",
        "total_transfers": "Total number of transfers",
        "total_technical_failures": "Total technical failures",
        "total_unclassified_failures": "Total unclassified failures",
    },
    order=("date_time",),
)

REPORTS = {
    report.name: report
    for report in (PATHWAY_OUTCOMES, FAILURE_DETAILS, INTEGRATION_TIMES, HOURLY_VOLUMES)
}
