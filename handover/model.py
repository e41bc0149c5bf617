"""Domain constants and schemas for the transfer tables and their supporting tables.

In a transfer, one practice requests a record and another sends it. All columns are nullable,
strings are compared exactly, and timestamps are wall-clock values without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Transfer statuses.
ON_TIME = "Integrated on time"
PROCESS_FAILURE = "Process failure"
TECHNICAL_FAILURE = "Technical failure"
UNCLASSIFIED_FAILURE = "Unclassified failure"
RECEIVED_STATUSES = (ON_TIME, PROCESS_FAILURE)
FAILED_STATUSES = (TECHNICAL_FAILURE, UNCLASSIFIED_FAILURE)
STATUSES = (*RECEIVED_STATUSES, *FAILED_STATUSES)

# Failure reasons for records that were received but missed the 8-day SLA.
INTEGRATED_LATE = "Integrated late"
NOT_INTEGRATED = "Transferred, not integrated"

# All failure reasons emitted by the upstream job.
FAILURE_REASONS = (
    INTEGRATED_LATE,
    NOT_INTEGRATED,
    "Final error",
    "Request not acknowledged",
    "Core extract not sent",
    "Contains fatal sender error",
    "COPC(s) not sent",
    "COPC(s) not acknowledged",
    "Transferred, not integrated, with error",
    "Ambiguous COPC messages",
)

# Standard description for each error code.
ERROR_DESCRIPTIONS = {
    6: "Not at surgery",
    7: "GP2GP disabled",
    9: "Unexpected EHR",
    10: "Failed to generate",
    11: "Failed to integrate",
    12: "Duplicate EHR",
    13: "Config issue",
    14: "Req not LM compliant",
    15: "ABA suppressed",
    17: "ABA wrong patient",
    18: "Req malformed",
    19: "Unauthorised req",
    20: "Spine error",
    21: "Extract malformed",
    23: "Sender not LM compliant",
    24: "SDS lookup",
    25: "Timeout",
    26: "Filed as attachment",
    28: "Wrong patient",
    29: "LM reassembly",
    30: "LM general failure",
    31: "Missing LM",
    99: "Unexpected",
}
UNKNOWN_ERROR = "Unknown error code"

DAY_SECONDS = 86_400
THREE_DAYS_SECONDS = 3 * DAY_SECONDS
EIGHT_DAYS_SECONDS = 8 * DAY_SECONDS

# A dataset shows outcomes as of a cutoff, in days after the request. They are final at 14 days.
SETTLED_CUTOFF_DAYS = 14

SIDES = ("requesting", "sending")
PATHWAY_COLUMNS = ("requesting_supplier", "sending_supplier")
SOURCE_ORDER_COLUMNS = ("file_date", "source_row")

# A practice's ODS code is stable, but its system id (ASID) changes when it switches supplier.
REQUESTER_ODS_CODE = "requesting_practice_ods_code"
REQUESTER_NAME = "requesting_practice_name"
REQUESTER_ASID = "requesting_practice_asid"
REQUESTER_SICBL_CODE = "requesting_practice_sicbl_ods_code"
REQUESTER_ATTRIBUTES = (
    "requesting_practice_sicbl_name",
    REQUESTER_SICBL_CODE,
    REQUESTER_NAME,
)
SENDER_ODS_CODE = "sending_practice_ods_code"
SENDER_ASID = "sending_practice_asid"
SENDER_SICBL_CODE = "sending_practice_sicbl_ods_code"

# Maps each error code array column to the column that holds its human-readable labels.
ERROR_LABEL_COLUMNS = {
    "final_error_codes": "unique_final_errors",
    "sender_error_codes": "unique_sender_errors",
    "intermediate_error_codes": "unique_intermediate_errors",
}
ERROR_CODE_COLUMNS = tuple(ERROR_LABEL_COLUMNS)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRANSFER_COLUMNS = {
    "conversation_id": StringType(),
    "date_requested": TimestampNTZType(),
    "last_sender_message_timestamp": TimestampNTZType(),
    "requesting_practice_asid": StringType(),
    "requesting_practice_name": StringType(),
    "requesting_supplier": StringType(),
    "requesting_practice_ods_code": StringType(),
    "requesting_practice_sicbl_ods_code": StringType(),
    "requesting_practice_sicbl_name": StringType(),
    "sending_practice_asid": StringType(),
    "sending_practice_name": StringType(),
    "sending_supplier": StringType(),
    "sending_practice_ods_code": StringType(),
    "sending_practice_sicbl_ods_code": StringType(),
    "sending_practice_sicbl_name": StringType(),
    "sla_duration": LongType(),
    "status": StringType(),
    "failure_reason": StringType(),
    "final_error_codes": ArrayType(LongType()),
    "sender_error_codes": ArrayType(LongType()),
    "intermediate_error_codes": ArrayType(LongType()),
}

DAILY_FILE_SCHEMA = _schema(**_TRANSFER_COLUMNS)

# Tables that combine multiple daily files. `source_row` is unique and increases within a file.
TRANSFERS_SCHEMA = _schema(
    source_row=LongType(), file_date=DateType(), **_TRANSFER_COLUMNS
)
EARLY_TRANSFERS_SCHEMA = _schema(
    source_row=LongType(),
    cutoff_days=IntegerType(),
    file_date=DateType(),
    **_TRANSFER_COLUMNS,
)
REDELIVERED_TRANSFERS_SCHEMA = _schema(
    source_row=LongType(),
    delivered_at=TimestampNTZType(),
    file_date=DateType(),
    **_TRANSFER_COLUMNS,
)

REPORT_REQUESTS_SCHEMA = _schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    report_name=StringType(),
    cutoff_days=IntegerType(),
    start_datetime=TimestampNTZType(),
    end_datetime=TimestampNTZType(),
    number_of_days=IntegerType(),
    number_of_months=IntegerType(),
    build_tag=StringType(),
    alert_enabled=BooleanType(),
    send_email_notification=BooleanType(),
)
INPUT_FILES_SCHEMA = _schema(object_key=StringType(), modified_at=TimestampNTZType())
ERROR_CODES_SCHEMA = _schema(code=LongType(), description=StringType())
