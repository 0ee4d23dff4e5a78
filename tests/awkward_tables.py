"""Generate a small data lake of edge cases within the tables' constraints. All text is synthetic.

It covers infinite and negative scores, negative amounts, month ends, midnight timestamps, orphaned foreign keys,
duplicates, and key skew: one loan and one borrower account for about a third of the rows.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOAN_IDS = [1] * 10 + list(range(2, 22))
USER_IDS = [100] * 4 + list(range(101, 109))
DAYS = [
    date(2023, 3, 31),
    date(2023, 4, 1),
    date(2023, 4, 2),
    date(2023, 4, 30),
    date(2023, 5, 14),
    date(2023, 5, 15),
    date(2023, 5, 16),
    date(2023, 5, 25),
    date(2023, 5, 30),
    date(2023, 5, 31),
    date(2023, 6, 1),
    date(2023, 6, 2),
    date(2023, 6, 2),
    date(2023, 6, 3),
    date(2023, 6, 27),
    date(2023, 6, 28),
    date(2023, 6, 30),
]
MONTH_ENDS = [
    date(year, month, 1) + timedelta(days=offset)
    for year, month in (
        (2022, 4),
        (2022, 6),
        (2022, 10),
        (2022, 12),
        (2023, 1),
        (2023, 3),
        (2023, 5),
        (2024, 3),
    )
    for offset in (-2, -1, 0, 1)
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.25, -0.0, 0.0]
EDGE_CASE_SCORES = [
    *EDGE_CASE_DOUBLES,
    1.0,
    1.5,
    0.009,
    9 * 0.001,
    0.5,
    0.5,
    0.999,
    1e-300,
]
SNAPSHOT_DAYS = [*DAYS, date(2024, 2, 29), date(2024, 3, 31)]
REPAYMENT_CHANNELS = [
    "NACH",
    " nach ",
    "Upload",
    "MANUAL",
    "AUTO",
    "offline_settlement",
    "AUTO\t",
    None,
]
NUMERIC_STRINGS = [
    "--",
    "",
    " ",
    " 712 ",
    "7.12e+02",
    "+.5",
    "5.",
    ".",
    "1e",
    "NaN",
    "-nan",
    " +Inf ",
    "infinity",
    "1,250",
    "12d",
    "0x1p3",
    "1_000",
    "1e999",
    "1e-999",
    "७१२",
    "12\n",
    "\t12",
    "9" * 5000 + "x",
]
CATEGORY_STRINGS = [
    "A",
    "A",
    "A",
    "a",
    " A",
    "B",
    "",
    "--",
    "a--b",
    "missing",
    "*",
    "\u00e9",
    "e\u0301",
    "Ａ",
    "😀",
    None,
]
REMARKS = [
    "",
    " ",
    "a,b",
    '"',
    '""',
    'said "no"',
    "back\\slash\\",
    "\\N",
    "null",
    "one\ntwo",
    "one\r\ntwo",
    "cr\r",
    "\n",
    " padded ",
    "#hash",
    "\ufeffmark",
    "tab\t",
    "🙂",
    "long " * 2000,
    None,
]
ADVERSE_KINDS = [
    "cheque_bounce",
    "nach_bounce",
    "min_balance_breach",
    "loan_default",
    "credit_card_overdue",
    "loan_emi_overdue",
    "credit_card_default",
    "NACH_BOUNCE",
    "account_frozen",
    None,
    None,
]
TABLE_KEYS = {
    "loan_days": ("loan_id", "full_date", "loaded_at"),
    "score_history": ("loan_id", "full_date", "scored_at"),
    "model_scores": ("loan_id", "full_date", "model_name", "scored_at"),
}


class RowFactory(random.Random):
    """Generates random test rows. Each method named after a table returns one row for that table."""

    def moment(self, day: date) -> datetime:
        return datetime.combine(
            day, self.choice([time.min, time.min, time(10), time.max])
        )

    def near(self) -> date:
        return self.choice(DAYS) + timedelta(days=self.randint(-3, 4))

    def any_day(self) -> date:
        return self.choice(
            [
                self.near(),
                self.choice(MONTH_ENDS),
                self.choice(DAYS) - timedelta(self.randint(0, 62)),
            ]
        )

    def money(self) -> Decimal | None:
        return self.choice(
            [
                None,
                *map(
                    Decimal,
                    ("0", "100", "100", "33.33", "250.50", "-40", "9999999999.99"),
                ),
            ]
        )

    def score(self) -> float | None:
        return self.choice(
            [self.random(), round(self.random(), 1), self.choice(EDGE_CASE_SCORES)]
        )

    def label(self) -> int | None:
        return self.choice([0, 0, 0, 1, 1, 1, -1, None])

    def number_text(self) -> str | None:
        return self.choice(
            [
                None,
                self.choice(NUMERIC_STRINGS),
                str(self.randint(-5, 900)),
                f"{self.uniform(-9, 9):.2f}e9",
            ]
        )

    def owner(self, loan_id: int) -> int:
        return USER_IDS[loan_id % len(USER_IDS)]

    def loans(self, row_index: int) -> dict:
        categorical_cols = (
            "loan_type",
            "user_type",
            "verification_type",
            "risk_bucket",
            "city",
        )
        return {name: self.choice(CATEGORY_STRINGS) for name in categorical_cols} | {
            "loan_id": row_index,
            "user_id": self.owner(row_index),
            "disbursed_on": self.choice(DAYS[:6]),
            "amount": Decimal(5000),
            "total_expected_amount": self.money(),
            "tenure_days": self.choice([None, 0, 30, 90]),
            "credit_score": self.number_text(),
        }

    def loan_days(self, row_index: int) -> dict:
        day = self.near()
        return {
            name: self.money()
            for name in ("due_amount", "paid_amount", "total_outstanding")
        } | {
            "loan_id": self.choice(LOAN_IDS),
            "full_date": day,
            "dpd": self.choice([-1, 0, 0, 0, 0, 1, 1, 2, 2, 3, 6, 10, 11, 40]),
            "loaded_at": self.moment(day + timedelta(days=self.choice([0, 1, 30]))),
        }

    def repayments(self, row_index: int) -> dict:
        return {
            "repayment_id": row_index,
            "loan_id": self.choice([*LOAN_IDS, None, 999]),
            "paid_at": self.moment(self.near()),
            "amount": self.money(),
            "channel": self.choice(REPAYMENT_CHANNELS),
            "pay_status": self.choice(
                ["success", "success", "Success", "failed", None]
            ),
            "loaded_at": self.moment(self.near()),
        }

    def collection_calls(self, row_index: int) -> dict:
        return {
            "call_id": row_index * 7 % 211,
            "loan_id": self.choice(LOAN_IDS),
            "called_at": self.moment(self.near()),
            "disposition": self.choice(CATEGORY_STRINGS),
            "remark": self.choice(REMARKS),
        }

    def bank_messages(self, row_index: int) -> dict:
        return {
            name: self.money()
            for name in ("amount", "available_balance", "card_due", "card_limit")
        } | {
            "message_id": row_index,
            "user_id": self.choice(USER_IDS[:-1]),
            "sent_at": self.moment(self.any_day()) if row_index % 20 else None,
            "readable": self.random() < 0.8,
            "account_kind": self.choice(["bank", "card", "Bank", None]),
            "direction": self.choice(["credit", "debit", "DEBIT", None]),
            "channel": self.choice(
                [
                    "UPI",
                    " upi ",
                    "ATM",
                    "Bank_Transfer",
                    "CHEQUE",
                    "CASH",
                    "WALLET",
                    None,
                ]
            ),
            "adverse_kind": self.choice(ADVERSE_KINDS),
            "loaded_at": self.moment(self.near()),
        }

    def ledger_entries(self, row_index: int) -> dict:
        same_user_entry_id = row_index % len(USER_IDS) + len(USER_IDS) * self.randrange(
            12
        )
        return {
            "entry_id": row_index,
            "user_id": self.owner(row_index) + (self.owner(row_index) == 107),
            "customer_id": self.choice([None, *range(12)]),
            "entry_kind": self.choice(
                ["credit"] * 3 + ["debit"] * 5 + ["customer_added", "signup", "note"]
            ),
            "entry_at": self.moment(self.any_day()),
            "amount": self.money(),
            "credit_entry_id": self.choice(
                [
                    same_user_entry_id,
                    same_user_entry_id,
                    same_user_entry_id,
                    self.randrange(2000),
                    None,
                ]
            ),
            "loaded_at": self.moment(self.near()),
        }

    def score_history(self, row_index: int) -> dict:
        day = self.choice(DAYS)
        return {
            "loan_id": self.choice(LOAN_IDS),
            "user_id": self.choice([*USER_IDS, None]),
            "full_date": day,
            "score": (
                self.choice([None, None, math.nan, 0.7])
                if day == DAYS[0]
                else self.score()
            ),
            "auto_cure_flag": self.label(),
            "scored_at": self.moment(day + timedelta(days=self.choice([0, 1, 40]))),
        }

    def model_scores(self, row_index: int) -> dict:
        row = self.score_history(row_index)
        model_names = ["DS", "ANL", "TXN", "SMS", "BUREAU"] + ["txn"] * (
            row["full_date"] > DAYS[6]
        )
        return row | {"model_name": self.choice(model_names)}

    def job_runs(self, row_index: int) -> dict:
        date_strings = [
            "",
            " ",
            "2023-05-15",
            "2023-5-1",
            "2023-02-30",
            "2023-05-15\n",
            "2024-01-01",
            "1900-01-01",
            "soon",
        ]
        return {
            "run_id": row_index,
            "job_name": self.choice(["DS", "ANL", "COMBINED", "ds"]),
            "started_at": self.moment(self.choice(DAYS[:8])),
            "run_state": self.choice(["success", "failed", "SUCCESS"]),
            "data_start_date": self.choice([None, self.choice(date_strings)]),
        }

    def cell(self, field: pa.Field):
        if pa.types.is_string(field.type):
            is_category = field.name.endswith("_type") or field.name in (
                "city",
                "disposition",
                "risk_bucket",
            )
            return self.choice(CATEGORY_STRINGS) if is_category else self.number_text()
        if pa.types.is_floating(field.type):
            return self.choice(
                [
                    self.random(),
                    self.uniform(-50, 5000),
                    round(self.random()),
                    self.choice(EDGE_CASE_DOUBLES),
                ]
            )
        if pa.types.is_decimal(field.type):
            return self.money()
        if pa.types.is_boolean(field.type):
            return self.choice([None, True, False])
        return self.choice([None, 0, 0, 1, 2, 3, 12, -99999])

    def snapshot_row(self, schema: pa.Schema) -> dict:
        loan_id = self.choice(LOAN_IDS)
        return {field.name: self.cell(field) for field in schema} | {
            "loan_id": self.choice([loan_id] * 15 + [None]),
            "user_id": self.choice([self.owner(loan_id)] * 10 + [None, 555]),
            "full_date": self.choice(
                [self.moment(self.choice(SNAPSHOT_DAYS))] * 15 + [None]
            ),
            "auto_cure_flag": self.label(),
            "roll_flag": self.label(),
            "tenure_days": 0.1,
            "credit_amnt": None,
        }


ROW_COUNTS = {
    "loans": 20,
    "loan_days": 900,
    "repayments": 700,
    "collection_calls": 200,
    "bank_messages": 900,
    "ledger_entries": 1200,
    "score_history": 500,
    "model_scores": 2000,
    "job_runs": 60,
}


def write(output_dir: Path, like: str, seed: int = 7) -> str:
    """Write the test lake to `output_dir`, reusing the schemas, manifests and models of the lake at `like`."""
    factory = RowFactory(seed)
    for name in ("feature_manifest", "model_trees"):
        pq.write_table(
            pq.read_table(f"{like}/{name}.parquet"), output_dir / f"{name}.parquet"
        )
    for name in ("feature_base", *ROW_COUNTS):
        schema = pq.read_schema(f"{like}/{name}.parquet")
        if name == "feature_base":
            rows = [factory.snapshot_row(schema) for _ in range(300)]
        else:
            rows = [
                getattr(factory, name)(row_index)
                for row_index in range(ROW_COUNTS[name])
            ]
        if name in TABLE_KEYS:
            rows = list(
                {
                    tuple(row[column] for column in TABLE_KEYS[name]): row
                    for row in rows
                }.values()
            )
        if name not in ("loans", "collection_calls", "job_runs"):
            rows += factory.sample(rows, 20) + [rows[0]] * 10
        factory.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
