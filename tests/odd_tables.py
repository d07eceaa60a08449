"""Generate small edge-case tables with ties, nulls, duplicates and unparseable values.

Values are sampled at random from short lists. All are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TRIALS = [
    "ST-1000000-KVA",
    "ST-1000000-KVA",
    "ST-2-AAB",
    "ST-2-AB",
    "st-2-ab",
    "ST-2-AB ",
    "Ü-7",
    "",
    "NA",
]
TRIAL_ALIAS_VARIANTS = [
    *TRIALS,
    "st_2_ab_v2",
    "ST 2 AC",
    "ST2ABB",
    "T2AB",
    "st2aaab",
    "ST-2-BA",
    "-v1",
    "8",
    "K7 V10",
]
LOTS = [f"L{number}" for number in range(40)] + [
    "l1",
    " L1",
    "L2 ",
    "\tl2",
    "",
    "é",
    "É",
    "\U0001f600",
    "～",
]
ORDERS = [f"O{number}" for number in range(150)] + ["", "o1", "\U0001f600", "～"]
WAREHOUSES = [
    "North",
    "north",
    "South",
    'East, Dock "2"',
    "West\r\nAnnex",
    "治験",
    "～",
    "\U0001f600",
    " ",
    "null",
]
DESCRIPTIONS = [
    "Tablets",
    "Vial 5%s \\",
    " padded ",
    "lone\rreturn\0\u2028",
    "\U0001f600" * 501,
]
MATERIALS = ["M1", "M2", "M3", "m1"]
COUNTRIES = ["Aland", "Borduria", "aland", "Côte", ""]
SITES = ["S1", "S2", "S3", "S4"]
STATUSES = [
    "Released",
    "In Progress",
    "Created",
    "Completed",
    "Closed",
    "released",
    "Created ",
]
QUANTITIES = [
    *(
        "0",
        "1",
        "2",
        "5",
        "20",
        "40",
        "79",
        "80",
        "300",
        "2.5",
        "0.1",
        "0.2",
        "-0.3",
        "-5",
        "-90",
        "007",
        "0.000001",
    ),
    *("999999999999999999", "-999999999999999998.999999", "9007199254740993"),
    *(
        "1,200",
        "12 EA",
        "+5",
        " 5",
        "5\n",
        "5.",
        ".5",
        "1e3",
        "0.1234567",
        "٣",
        "",
        "1" * 19,
    ),
]
BAD_DATES = [
    *(
        "TBD",
        "",
        "2025-02-30",
        "2025-13-01",
        "0000-01-01",
        "2025-1-1",
        "2025-11-1 ",
        " 2025-11-01",
    ),
    *(
        "2025-11-01\n",
        "2025-11-01T00",
        "2025/11/01",
        "２０２５-11-01",
        "12025-1-11",
        "+2025-1-11",
    ),
]
EDGE_DATES = [
    "2025-08-12",
    "2025-08-13",
    "2025-11-13",
    "2025-11-14",
    "2025-12-13",
    "2025-12-14",
    "2026-01-12",
]
EDGE_DATES += ["2026-01-13", "2026-02-12", "2026-02-13", "2024-02-29", "9999-12-31"]
TIMELINES = [
    "9 days",
    "10-14 days by road",
    "2 legs, 9 DAYS",
    "0day",
    "3 weeks",
    "7\tdays",
    "٣ days",
    "45  Days",
]
DETAILS = [
    *(f'{{"order_id": "O{number}", "order_status": "Created"}}' for number in range(3)),
    '{"order_id": "O1", "order_status": null}',
    ' {"order_status": 5, "order_id": "O2"}\n',
    '{"order_id": "\\u00e9"}',
    '{"total_patients": 3, "visits_per_month": 1.5}',
    *(
        '{"order_id": 7}',
        '{"ORDER_ID": "O1"}',
        '[{"order_id": "O1"}]',
        '{"order_id": "O1"} x',
        "{'order_id': 'O1'}",
    ),
    *('{"order_id": "O1"', '{"order_id": "O1"}{}', '"O1"', "{}", "null", ""),
]
RUN_TIMES = [
    datetime(2025, 10, 20, tzinfo=UTC),
    datetime(2025, 11, 2, 4, 45, tzinfo=UTC),
    datetime(2025, 11, 9, 8, 0, 5, 250000, tzinfo=UTC),
    datetime(2025, 11, 9, 8, 0, 5, 250001, tzinfo=UTC),
    datetime(2025, 11, 10, tzinfo=UTC),
    datetime(2025, 11, 11, tzinfo=UTC),
    datetime(2025, 11, 12, 23, 59, 59, 999999, tzinfo=UTC),
]
HEADERS = {
    "gateway-inventory.csv": "Protocol,Part ID,Description (Unblinded),Facility,Quantity Available,"
    "Quantity Total,Expiry Date,Lot ID (Client)",
    "lot_status.csv": "Trial Alias,Warehouse/Affiliate,Site Number,Country,Package Description,Lot Number",
    "site-shipments.csv": "Trial Alias,Site Number,Country,Shipment (#),Package Description,Package Count,"
    "Request Date",
    "country_enrollment.csv": "trial_alias,country_name,total_enrolled_forecast,total_enrolled_planned,"
    "total_enrolled_actual",
    "broken.csv": 'a,"b, ""c"".d"',
    "header_only.csv": "x,y",
    "zero_bytes.csv": None,
    "UPPER.CSV": "a,b",
    "old.csv/inner.csv": "a,b",
}
CSV_FIELDS = [
    *(
        "",
        "NA",
        '"N/A"',
        '""',
        "L1",
        "L2",
        "3",
        "40",
        '"5"',
        "-2",
        "+7",
        "2.5",
        " 3",
        "2025-11-01",
        "TBD",
        "治験",
    ),
    *(
        '"a, b"',
        '"say ""x"""',
        '"two\nlines"',
        '"a\n\n1,2\r\n""b"", c"',
        '5" vial',
        " ",
        "back\\slash",
    ),
]


def write_edge_case_tables(folder: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all twelve tables to ``folder`` as Parquet. If ``empty`` is set, only ``extract_files`` has rows."""
    for name, table in _RandomTableGenerator(seed).tables().items():
        pq.write_table(
            table[:0] if empty and name != "extract_files" else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


def _date_range(start_date: str, end_date: str, step: int = 1) -> list[str]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [
        str(start + timedelta(days=offset))
        for offset in range(0, (end - start).days + 1, step)
    ]


class _RandomTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def rows(self, num_rows: int, repeats: bool = True, **choices: list) -> pa.Table:
        """Generate random rows with about 8% nulls. If ``repeats`` is set, duplicate the first 10% of rows."""
        columns = {
            name: pa.array(
                [
                    self.random.choice(values) if self.random.random() > 0.08 else None
                    for _ in range(num_rows)
                ]
            )
            for name, values in choices.items()
        }
        table = pa.table(columns)
        return pa.concat_tables([table, table[: num_rows // 10]]) if repeats else table

    def tables(self) -> dict[str, pa.Table]:
        order_dates = _date_range("2025-07-01", "2025-12-30", 4) + BAD_DATES[:4]
        return {
            "visits": self.rows(
                900,
                trial_alias=TRIALS[:-2],
                patient=[f"P{number}" for number in range(25)] + [""],
                visit_date=_date_range("2024-10-01", "2025-12-31", 3)
                + EDGE_DATES
                + BAD_DATES,
                site_id=SITES,
                country=COUNTRIES,
                reported_at=[
                    datetime(2025, month, 1, 8, 0, 0, microsecond, UTC)
                    for month in range(1, 12)
                    for microsecond in (0, 1)
                ],
            ),
            "inventory": pa.concat_tables(
                [
                    self.inventory(
                        350,
                        LOTS,
                        _date_range("2025-09-01", "2026-06-01", 9)
                        + EDGE_DATES
                        + BAD_DATES,
                    ),
                    self.inventory(
                        120,
                        [f"F{n}" for n in range(50)],
                        ["2026-02-13", "2026-05-01", "2027-01-01"],
                    ),
                    self.inventory(30, ["L3"], ["0001-06-01"]),
                ]
            ),
            "allocations": self.rows(
                220,
                order_id=ORDERS,
                order_status=STATUSES,
                material_component_batch=[*LOTS, "F1", "unknown"],
                trial_alias=TRIALS,
                material_description=DESCRIPTIONS,
                allocated_qty=[-3, 0, 1, 5, 20, 80, 300, 5000],
            ),
            "distribution_orders": self.rows(
                250,
                order_number=[*ORDERS, "unallocated"],
                trial_alias=TRIALS,
                site_id=SITES,
                ivrs_number=["R1", "R2"],
                status=STATUSES,
                order_date=order_dates,
                requested_delivery_date=order_dates,
                actual_delivery_date=order_dates + 30 * [None],
            ),
            "inspection_lots": self.rows(
                90,
                order_number=ORDERS,
                batch_number=LOTS,
                material_number=MATERIALS[:2],
                inspection_type=["Re-evaluation", "re-evaluation", "Periodic"],
                start_date=order_dates,
                usage_decision_code=[*"AAAAAABBBBC", "c", "AA"],
                usage_decision_date=[*order_dates[:12:4], "TBD"],
            ),
            "enrollment_rates": self.rows(
                120,
                trial_alias=TRIAL_ALIAS_VARIANTS,
                country=COUNTRIES[:2],
                site_id=SITES[:2],
                report_year=[2023, 2024, 2025, 2025],
                monthly_counts=[self.monthly_counts() for _ in range(60)],
            ),
            "submissions": self.rows(
                400,
                filename_v=["b.pdf", "a.pdf", "B.pdf"],
                clinical_study_v=TRIAL_ALIAS_VARIANTS[:12],
                country=COUNTRIES[:3],
                type_v=["Shelf-Life Extension", "Shelf-Life Extension", "Label Change"],
                status_v=["Approved", "Approved", "Filed"],
                submission_outcome=["Granted", "Refused", "Questions Open"],
                approved_date_c=["2025-01-01", "2025-02-01", "TBD"],
            ),
            "shipping_timelines": self.rows(
                14, ip_timeline=TIMELINES, country_name=COUNTRIES[:4]
            ),
            "findings_history": self.history(400),
            "finding_updates": self.updates(700),
            "extract_files": pa.table(
                {"file_name": list(HEADERS), "header_line": list(HEADERS.values())}
            ),
            "extract_records": self.records(),
        }

    def inventory(self, num_rows: int, lots: list[str], dates: list[str]) -> pa.Table:
        return self.rows(
            num_rows,
            lot_number=lots,
            expiration_date=dates,
            warehouse_name=WAREHOUSES,
            actual_qty=QUANTITIES,
            trial_alias=TRIALS,
            description=DESCRIPTIONS,
            material_number=MATERIALS,
            country=COUNTRIES,
            wh_lpn_number=["H1", "H2"],
            package_status=["Usable", "Usable", "Usable", "usable", "Broken"],
            dnsa=[0, 1, 30, -5],
        )

    def monthly_counts(self) -> str:
        entries = [
            "0",
            "1",
            "2",
            " 3",
            "9 ",
            "40",
            "007",
            "",
            "n/a",
            "-1",
            "\t4",
            "1234567890",
        ]
        return ",".join(
            self.random.choices(entries, k=self.random.choice([10, 12, 12, 13]))
        )

    def history(self, num_rows: int) -> pa.Table:
        table = self.rows(
            num_rows,
            repeats=False,
            severity=["CRITICAL", "CRITICAL", "HIGH", "MEDIUM", "critical"],
            trial_alias=TRIALS[:3],
            location=WAREHOUSES[:2],
            batch_lot=LOTS[:2],
            material_description=DESCRIPTIONS[-2:],
            expiry_date=[date(2026, 1, 1)],
            days_until_expiry=[pa.scalar(days, pa.int32()) for days in (-3, 40)],
            current_quantity=[0.0, 2.5, 1e7],
            projected_shortage_date=[date(2025, 12, 1)],
            weekly_consumption_rate=[10.0],
            weeks_until_stockout=[0.25],
            details=DETAILS,
            recommended_action=["Act", ""],
            email_sent=[True, False],
            acknowledged=[True, False, False],
            acknowledged_by=["planner"],
            acknowledged_at=[*RUN_TIMES, *14 * [None]],
            created_at=RUN_TIMES,
        )
        required_columns = {
            "id": [
                number << 14 for number in self.random.sample(range(-5, 500), num_rows)
            ],
            "run_timestamp": self.random.choices(RUN_TIMES, k=num_rows),
            "alert_type": self.random.choices(
                ["EXPIRY_ALERT", "SHORTFALL_PREDICTION", "OTHER"], [6, 3, 1], k=num_rows
            ),
        }
        return pa.table(required_columns | dict(zip(table.column_names, table.columns)))

    def updates(self, num_rows: int) -> pa.Table:
        table = self.rows(
            num_rows,
            repeats=False,
            finding_id=[number << 14 for number in range(-5, 200)],
            update_type=[
                "email_sent",
                "email_sent",
                "acknowledged",
                "reopened",
                "Acknowledged",
            ],
            actor=["planner", "auditor"],
            event_at=[
                datetime(2025, 11, day, 8, 0, 0, microsecond, UTC)
                for day in (1, 3, 9, 11, 13)
                for microsecond in (0, 1)
            ],
        ).add_column(
            0, "update_id", pa.array(self.random.sample(range(num_rows), num_rows))
        )
        return pa.concat_tables([table, table[: num_rows // 10]])

    def records(self) -> pa.Table:
        records = []
        for name, header in HEADERS.items():
            if name not in ("header_only.csv", "zero_bytes.csv"):
                num_columns = 2 if name == "broken.csv" else header.count(",") + 1
                field_counts = (
                    [num_columns] * 6
                    + [0, 1, num_columns - 1]
                    + ([] if name == "lot_status.csv" else [num_columns + 1])
                )
                lines = [
                    ",".join(
                        self.random.choices(
                            CSV_FIELDS, k=self.random.choice(field_counts)
                        )
                    )
                    for _ in range(60)
                ]
                records += [(name, line) for line in (*lines, header, lines[0])]
        records += [
            ("broken.csv", 'x,"never closed'),
            ("site-shipments.csv", '"never ""closed'),
        ]
        indexed_records = [
            dict(record_id=i, file_name=name, record_text=text)
            for i, (name, text) in enumerate(records)
        ]
        return pa.Table.from_pylist(
            self.random.sample(indexed_records, len(indexed_records))
        )
