"""Generate random input tables from value pools small enough to cover edge-case combinations.

All names, identifiers and deliberately corrupted codes are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from claimtally.functions.fields import CODE_SYSTEMS, MEDICAL_FIELDS
from claimtally.sources.schemas import INPUT_TABLES
from tests.tables import build_arrow_table

FILES_PER_TABLE = 3

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2025, 1, 31)

_VALID_CODES = [
    "A1234",
    "A1235",
    "B1234",
    "AA234",
    "0012",
    "012",
    "12",
    "00000000012",
    "é😀12",
]
_INVALID_CODES = [
    "a1234",
    "A12.34",
    " A1234",
    "A123",
    "A12345",
    "A234",
    "1-2",
    "2",
    " ",
    ".",
    "é😀13",
    "ａ1234",
    "x" * 300,
]
_REGISTERED_NPIS = [
    "9999990002",
    "9999990010",
    "9999990028",
    "9999990036",
    "9999990044",
    "9999990051",
    "odd",
]
_UNREGISTERED_NPIS = [
    "9999990077",
    "9999990078",
    "999999007",
    "9999990002\n",
    "９９９９９９００００",
    " ",
]
_AMOUNTS = [
    "10.00",
    "10.00",
    "-10.00",
    "25.50",
    "-25.50",
    "0.00",
    "0.01",
    "1999.99",
    "123456789.12",
    None,
]
_BAD_MONTHS = [
    None,
    "",
    "unknown",
    "202313",
    "202400",
    "2023/04",
    "2024-03-01",
    "190001",
    "202502",
    "99999999999",
]
_LOAD_TIMES = [
    datetime(2024, 4, 2),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2024, 12, 1),
]
_LOAD_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 2, 4, 7)
    for micros in (-1, 0, 1)
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each input table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    medical_rows = rng.with_repeats([rng.medical_line() for _ in range(1500)])
    medical_rows += [
        {**line, "claim_id": f"c{rng.randrange(600)}"}
        for line in rng.sample(medical_rows, 100)
    ]
    core_rows = [rng.core_line(line) for line in medical_rows if rng.random() < 0.9] + [
        rng.core_line() for _ in range(200)
    ]
    pharmacy_rows = [rng.pharmacy_line() for _ in range(300)] + [
        {"dispensing_date": None, "paid_date": None}
    ]
    days = [
        FIRST_DAY + timedelta(offset)
        for offset in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    return {
        "member_months": rng.with_repeats([rng.enrollment() for _ in range(1500)]),
        "input_medical_claim": medical_rows,
        "core_medical_claim": rng.with_repeats(core_rows),
        "input_pharmacy_claim": rng.with_repeats(pharmacy_rows),
        "code_sets": [
            {
                "code_system": system,
                "code": code,
                "added_on": rng.choice([None, "2024-09-30", "2024-10-01"]),
            }
            for system in CODE_SYSTEMS
            if system not in ("provider", "ndc")
            for code in [*_VALID_CODES, ""]
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3]))
        ],
        "ndc_codes": [{"ndc": code} for code in [*_VALID_CODES, "00000000012"]],
        "provider_registry": [
            {"npi": npi, "specialty": rng.choice(["surgery", None])}
            for npi in _REGISTERED_NPIS
        ],
        "ref_calendar": [
            {
                "full_date": day,
                "day": day.day,
                "year_month_int": int(f"{day:%Y%m}"),
                "year_month": f"{day:%Y-%m}",
            }
            for day in days
        ],
    }


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], parts: range = range(FILES_PER_TABLE)
) -> None:
    """Write the selected Parquet part files of each table. Rows are distributed round-robin, in no meaningful order."""
    for spec in INPUT_TABLES:
        if spec.name in tables:
            table_dir = data_dir / f"{spec.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            for part in parts:
                rows = tables[spec.name][part::FILES_PER_TABLE]
                pq.write_table(
                    build_arrow_table(spec, rows), table_dir / f"part-{part}.parquet"
                )


class _RandomRowGenerator(random.Random):
    def mostly(self, default, alternatives, probability=0.8):
        return default if self.random() < probability else self.choice(alternatives)

    def with_repeats(self, rows):
        reingested_rows = [
            {**row, "ingest_datetime": self.load_time()}
            for row in self.sample(rows, len(rows) // 10)
        ]
        return rows + reingested_rows + self.sample(rows, len(rows) // 10)

    def load_time(self):
        return self.choice(_LOAD_TIMES) + self.choice(_LOAD_OFFSETS)

    def month(self):
        return date(
            self.choice([2023, 2024]), self.choice([1, 2, 3, 4, 7, 10, 11, 12]), 1
        )

    def day(self):
        edge_cases = [
            None,
            None,
            None,
            FIRST_DAY - timedelta(1),
            LAST_DAY,
            LAST_DAY + timedelta(1),
            date(1900, 1, 1),
        ]
        return self.mostly(
            self.month() + timedelta(self.choice([0, 1, 27])), edge_cases, 0.85
        )

    def moment(self):
        day = self.day()
        return day and datetime.combine(day, self.choice([time.min, time.max]))

    def code(self, valid_codes, invalid_codes, day=None):
        valid_probability = 0.5 if day and day.month == 4 else 0.85
        return self.mostly(
            self.choice(valid_codes),
            [None, "", self.choice(invalid_codes)],
            valid_probability,
        )

    def shared_columns(self):
        return {
            "data_source": self.mostly(
                "legacy_export", ["north_feed", "north_feed", "", None]
            ),
            "payer": self.mostly(None, ["", "", "Quillmere Health", ' a,"b"\\\n'], 0.6),
            "plan": self.mostly("Indemnity", ["", None], 0.7),
            "person_id": self.mostly(
                f"p{self.randrange(16)}", ["p0", "p0", "", None, "😀", "ｚ"], 0.7
            ),
            "ingest_datetime": self.load_time(),
        }

    def enrollment(self):
        row, month = self.shared_columns(), self.month()
        return {
            **row,
            "year_month": self.mostly(
                f"{month:{self.choice(['%Y%m', '%Y-%m', ' %Y%m '])}}", _BAD_MONTHS, 0.9
            ),
            "member_id": self.mostly(
                f"card-{row['person_id']}",
                ["", None, f"card-p{self.randrange(16)}"],
                0.97,
            ),
        }

    def line(self):
        return {
            **self.shared_columns(),
            "claim_id": self.mostly(f"c{self.randrange(600)}", ["c0", "", None], 0.9),
            "claim_line_number": self.mostly(self.randint(1, 3), [None], 0.95),
            "paid_date": self.day(),
            "paid_amount": self.choice(_AMOUNTS),
        }

    def medical_line(self):
        start_time = self.moment()
        code_pools = {"provider": (_REGISTERED_NPIS[:5], _UNREGISTERED_NPIS)}
        codes = {
            f.name: self.code(
                *code_pools.get(f.system, (_VALID_CODES, _INVALID_CODES)), start_time
            )
            for f in MEDICAL_FIELDS
        }
        return {
            **self.line(),
            **codes,
            "claim_type": self.mostly(
                self.choice(["institutional", "professional"]),
                [None, "", "Professional"],
            ),
            "claim_line_start_date": start_time,
            "claim_start_date": self.moment(),
            "drg_code_type": self.choice(["ms-drg", "apr-drg", "MS-DRG", "", None]),
            "replaces_claim_id": self.mostly(
                None, ["", f"c{self.randrange(20)}", f"c{self.randrange(700)}"], 0.7
            ),
            "charge_amount": self.choice(_AMOUNTS),
        }

    def core_line(self, raw_line=None):
        line = raw_line or self.medical_line()
        start_dates = {
            name: line[name] and line[name].date()
            for name in ("claim_line_start_date", "claim_start_date")
        }
        return {
            **line,
            **start_dates,
            "paid_amount": self.mostly(line["paid_amount"], _AMOUNTS, 0.9),
        }

    def pharmacy_line(self):
        return {
            **self.line(),
            "dispensing_date": self.moment(),
            "ndc_code": self.code(_VALID_CODES, _INVALID_CODES),
        }
