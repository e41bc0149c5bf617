"""Synthetic edge-case tables, much dirtier than production data and with unusual strings.

Values are sampled from small pools so that duplicates, ties and boundary values are common. Nullable
columns are often null, and each pool is skewed so its first value fills about a third of the rows.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from handover import model
from handover.functions.paths import daily_file_key
from handover.plans.reports import REPORTS
from tests.builders import Record

_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2024-03-31 2023-10-29 2023-12-10 2023-12-11 2023-12-31 2024-01-01 2024-01-15 2024-01-16 "
        "2024-01-30 2024-02-29 2024-03-01 2024-03-05 2024-03-17 2024-03-22 2024-03-24 2024-03-25 "
        "2024-04-01 2024-04-04 2024-04-05 2024-04-07"
    ).split()
]
_NAMES = [
    "Harbour",
    "harbour",
    "",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn\r\n",
    "#tab\t",
    "null",
    "\ufeffmark",
    "\uffee",
    "\U0001f3e5",
]
_SUPPLIERS = ["Alder", "Birch, Ltd", "", "Alder ", "\u00e9", "e\u0301"]
_PRACTICES = ["P1", "p1", "", *(f"P{number}" for number in range(2, 12))]
_LOCATIONS = ["L1", "l1", "", "01", "a/b=c%", "\u00e9*", "x" * 300]
_INVALID_STATUSES = ["technical failure", "", "absent"]
_STATUSES = [*model.FAILED_STATUSES, *model.RECEIVED_STATUSES * 4, *_INVALID_STATUSES]
_REASONS = [
    model.NOT_INTEGRATED,
    model.INTEGRATED_LATE,
    "Final error",
    "integrated late",
    "",
    None,
]
_DURATIONS = [
    259200,
    259201,
    691200,
    691201,
    1209600,
    1209601,
    86400,
    1,
    0,
    -5,
    2**40,
    2**63 - 1,
]
_CODES = [30, 6, 7, 99, 100, 0, -1, 2**40, None]


def generate_edge_case_tables(
    seed: int, num_rows: int = 900
) -> dict[str, list[Record]]:
    generator = _RecordGenerator(seed)
    delivery_times = [
        datetime(2024, 3, 31, 1, 30),
        datetime(2024, 3, 31, 2, 15),
        datetime(2024, 1, 1),
    ]
    redelivered_dates = [*_DAYS[:3], date(2024, 4, 9)]
    requests = [generator.request(request_id) for request_id in range(num_rows // 3)]
    return {
        "transfers": generator.transfers(num_rows),
        "early_transfers": [
            row | {"cutoff_days": generator.choice([0, 0, 3, 3, 14, 20])}
            for row in generator.transfers(num_rows // 2)
        ],
        "redelivered_transfers": [
            row
            | {
                "delivered_at": generator.choice(delivery_times),
                "file_date": generator.choice(redelivered_dates),
            }
            for row in generator.transfers(num_rows // 3)
        ],
        "report_requests": requests + requests[::7],
        "input_files": [
            {
                "object_key": daily_file_key(cutoff, day),
                "modified_at": delivery_times[0],
            }
            for cutoff in (0, 14)
            for day in _DAYS
        ],
        "error_codes": [
            {"code": 6, "description": 'Kept as "loose", for now'},
            {"code": 30, "description": "Other – no cause"},
            {"code": 0, "description": ""},
            {"code": 99, "description": model.UNKNOWN_ERROR},
        ],
    }


class _RecordGenerator(Random):
    def value(self, pool: list):
        sample = self.random()
        return None if sample < 0.1 else pool[0] if sample < 0.4 else self.choice(pool)

    def transfers(self, count: int) -> list[Record]:
        row_numbers = self.sample(range(-count, 50 * count), count)
        return [
            self.transfer(count // 3) | {"source_row": row_number}
            for row_number in row_numbers
        ]

    def transfer(self, num_conversations: int) -> Record:
        file_date = self.value(_DAYS) or self.choice(_DAYS)
        requested_at = datetime.combine(file_date, time()) + timedelta(
            days=self.choice([0, 0, 0, 0, -1, -2, -14, -15, 1, 20]),
            hours=self.choice([0, 1, 1.5, 2, 4, 23]),
            microseconds=self.choice([0, 0, 1, -1]),
        )
        message_delays = [
            timedelta(0),
            timedelta(seconds=-1),
            timedelta(hours=1, microseconds=5),
        ]
        rare_codes = [1000 + file_date.toordinal() % 50] * 2
        conversation_ids = [
            "hot",
            "HOT",
            *[""] * 18,
            *map(str, range(num_conversations)),
        ]
        record = {
            "file_date": file_date,
            "conversation_id": self.value(conversation_ids),
            "date_requested": self.value([requested_at]),
            "last_sender_message_timestamp": self.value(
                [requested_at + delay for delay in message_delays]
            ),
            "sla_duration": self.value(
                [*_DURATIONS, *self.sample(range(250_000, 260_000), 5)]
            ),
            "status": self.value(_STATUSES),
            "failure_reason": self.value(_REASONS),
        }
        for column in model.ERROR_CODE_COLUMNS:
            error_codes = self.choices(_CODES + rare_codes, k=self.randint(1, 4))
            record[column] = self.value([[], error_codes])
        for side in model.SIDES:
            record |= {
                f"{side}_practice_asid": self.value(["001", "1", "", "002", "003"]),
                f"{side}_practice_name": self.value(_NAMES),
                f"{side}_supplier": self.value(_SUPPLIERS),
                f"{side}_practice_ods_code": self.value(_PRACTICES),
                f"{side}_practice_sicbl_ods_code": self.value(_LOCATIONS),
                f"{side}_practice_sicbl_name": self.value(_NAMES),
            }
        return record

    def request(self, request_id: int) -> Record:
        midnights = [datetime.combine(day, time()) for day in _DAYS]
        window_bounds = [
            None,
            *midnights,
            datetime(2024, 1, 1, 0, 0, 0, 1),
            datetime(2021, 2, 28),
        ]
        return {
            "request_id": request_id,
            "requested_at": self.choice(midnights)
            + timedelta(minutes=self.choice([0, 90, 1439])),
            "report_name": self.value([*REPORTS, "transfer_details_by_hour"]),
            "cutoff_days": self.value([14, 0, 3, 20, 7, 999, 1000, -1]),
            "start_datetime": self.value(window_bounds),
            "end_datetime": self.value([midnights[-1], *window_bounds]),
            "number_of_days": self.value([None, 0, 1, 28, 28, 90, 90, 999, 2**31 - 1]),
            "number_of_months": self.value([None, 0, 1, 1, 3, 3, 14, 14, -(2**31)]),
            "build_tag": self.value(["a1", ""]),
        }
