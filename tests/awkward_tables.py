"""Small synthetic tables in which nearly every row is an edge case.

Timestamps fall on or near query cutoffs and daylight saving transitions. Strings are empty, padded,
visually confusable or reserved in some format. Ids can be negative and many messages are malformed.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from ledgerline.sources.datasets import TABLES
from tests.support import add_input_file, make_log_line

BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text).replace(tzinfo=UTC)
    for text in (
        "2024-11-03T04:00 2024-12-30 2025-01-01 2025-01-30 2025-02-15T12:00 2025-03-01 "
        "2025-03-09T06:00 2025-03-18 2025-03-29 2025-03-31 2025-04-01"
    ).split()
]
TEXTS = [
    "",
    "  ",
    "a",
    "A",
    "\u00e9",
    "e\u0301",
    "😀",
    "\uffff",
    "null",
    "-",
    "*",
    "a\nb",
    'q"\\',
]
AMOUNTS = [
    "0",
    "-0.01",
    "99999999.99",
    "-99999999.99",
    "5000",
    "5000",
    "4000",
    "9999.99",
    "10000",
]
DAYS = [
    None,
    date(2025, 1, 1),
    date(2025, 1, 1),
    date.min,
    date(1582, 10, 10),
    date.max,
]
OBJECT_KEYS = ["a"] * 20 + [
    "a/",
    "/a",
    "a/b/c",
    "archive/1",
    *[f"t/{n}" for n in range(60)],
]


class EdgeCaseTables:
    """A test data generator with one method per input table that returns its rows."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        ids = [*self.rng.sample(range(-300, 900), 700), 2**62, -(2**63)]
        self.transactions = [self.transaction(txn_id) for txn_id in ids]

    def write(self, data_dir: Path) -> None:
        for name in TABLES:
            add_input_file(data_dir, name, getattr(self, name)())

    def any_of(self, *options):
        return self.rng.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.rng.random() < 0.85 else self.any_of(*alternatives)

    def instant(self) -> datetime:
        return self.any_of(*BOUNDARY_TIMESTAMPS) + timedelta(
            days=self.any_of(0, 0, 0, 1, -1, 7, 14, -30),
            seconds=self.any_of(
                0, 0, 0, 1, -1, 30, 60, 300, 3600, self.rng.randrange(900)
            ),
            microseconds=self.any_of(0, 0, 1, -1, 500_000),
        )

    def amount(self) -> Decimal:
        return Decimal(self.any_of(*AMOUNTS, f"{self.rng.randrange(900)}.5"))

    def status(self) -> str | None:
        return self.mostly(
            self.any_of("completed", "pending", "cancelled", None), *TEXTS
        )

    def transaction(self, txn_id: int) -> dict:
        return {
            "id": txn_id,
            "account_id": self.mostly(
                f"ACC-{self.any_of(1, self.rng.randrange(60))}", *TEXTS
            ),
            "amount": self.amount(),
            "currency": self.mostly(self.any_of("USD", "USD", "EUR", None), *TEXTS),
            "transaction_type": self.mostly(
                self.any_of("deposit", "withdraw", "transfer"), *TEXTS
            ),
            "description": self.mostly(None, *TEXTS),
            "created_at": self.instant(),
            "status": self.mostly("pending", *TEXTS),
        }

    def json_fields(self) -> dict:
        txn = self.any_of(*self.transactions)
        fields = dict(
            self.mostly(txn, self.transaction(txn["id"]), self.transaction(2000))
        )
        fields["amount"] = self.mostly(float, str)(fields["amount"])
        fields["created_at"] = fields["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
        field_to_corrupt = self.any_of(*fields)
        fields[field_to_corrupt] = self.mostly(
            fields[field_to_corrupt], None, "x", 7, True, ""
        )
        fields.pop(self.mostly(None, *fields), None)
        return fields

    def json_text(self, value: dict) -> str:
        text = json.dumps(
            value, ensure_ascii=self.mostly(False, True), indent=self.mostly(None, 1)
        )
        return self.mostly(text, text[:-2], "", " ", "[]", "{}", "\n")

    def message(self) -> str:
        return self.json_text(
            {"action": self.mostly("create", None), "data": self.json_fields()}
        )

    def payment(self) -> tuple:
        return (
            self.mostly("transaction", "chargeback", "refund", None),
            self.mostly(
                f"user_{self.any_of(1, '01', self.rng.randrange(40))}", None, "guest"
            ),
            self.mostly(
                f"merchant_{self.rng.randrange(30)}", None, "merchant_" + "9" * 18
            ),
            self.mostly(str(self.any_of(*DAYS)), None, "2025-02-30"),
            self.any_of(
                None, "5", "5.004", "+5.0", "0.5e1", " 5", "1e8", str(self.amount())
            ),
            self.any_of(None, "created", "active", "finished"),
        )

    def logged_request(self) -> str:
        local_ts = self.instant().astimezone(
            timezone(timedelta(minutes=self.any_of(0, 330, -480)))
        )
        line = make_log_line(
            self.mostly(f"R{self.rng.randrange(999)}", "-"),
            local_ts.strftime("%d/%b/%Y:%H:%M:%S %z"),
            self.mostly("10.0.0.1", "-", "192.0.2.10"),
            self.any_of("-", "*", "role/etl/x", "etl", "role//x", "/p"),
            self.mostly("REST.GET.OBJECT", "GetObject", "-", "REST.PUT.ACL", "*"),
            self.mostly(self.any_of(*OBJECT_KEYS), "-"),
            self.any_of("199", "200", "299", "403", "403", "500", "-"),
            self.any_of("-", "0", "007", "123456789012"),
        )
        return self.mostly(
            line, f"{line} x", f"{line} ", line[:-4], line.replace("private", "-")
        )

    def bank_transactions(self) -> list:
        recurring_txn = {
            **self.transaction(0),
            "account_id": "weekly",
            "amount": Decimal(1),
        }
        return self.transactions + [
            {
                **recurring_txn,
                "id": 1000 + day,
                "created_at": BOUNDARY_TIMESTAMPS[2] + timedelta(day),
            }
            for day in (0, 6, 15)
        ]

    def txn_requests(self) -> list:
        bodies = [
            self.mostly(self.json_text(self.json_fields()), None) for _ in range(400)
        ]
        return [
            (request_id, self.instant(), body)
            for request_id, body in enumerate(bodies, -50)
        ]

    def topic_records(self) -> list:
        records = [
            (
                partition,
                offset,
                self.instant(),
                self.any_of(None, *TEXTS),
                self.message() or None,
            )
            for partition in (-1, 0, 7)
            for offset in self.rng.sample(range(-100, 400), 350)
        ]
        return records + self.rng.choices(records, k=100)

    def archive_lines(self) -> list:
        files = {
            key: self.instant()
            for key in (*TEXTS, *[f"archive/{n}" for n in range(250)])
        }
        return [
            (key, line_no, self.mostly(written_at, self.instant()), self.message())
            for key, written_at in files.items()
            for line_no in range(1, self.rng.randrange(2, 8))
        ]

    def fraud_labels(self) -> list:
        labelled = self.rng.choices(self.transactions, k=600)
        return [
            (row["id"], self.instant(), self.any_of(None, True, False))
            for row in labelled
        ]

    def sale(self) -> list:
        return [
            (
                sale_id,
                self.any_of(*DAYS),
                self.status(),
                self.any_of(None, Decimal(5), self.amount()),
                self.any_of(None, 1, -1, 2**40, self.rng.randrange(40)),
            )
            for sale_id in self.rng.sample(range(-200, 400), 400)
        ]

    def payment_events(self) -> list:
        return [
            (event_id, *self.payment())
            for event_id in self.rng.sample(range(-200, 1400), 1200)
        ]

    def sale_inserts(self) -> list:
        return [
            (
                seq_no,
                self.any_of(None, self.rng.randrange(-300, 500)),
                self.mostly(f" {self.any_of(*DAYS)}", None, ""),
                self.mostly(self.status(), "x" * 100 + "  ", "é" * 101),
                self.mostly(str(self.amount()), None, " 1.005", "1e-3", "x"),
                self.any_of(None, "+1", "-2147483648", "2147483648", " 007"),
            )
            for seq_no in range(-20, 400)
        ]

    def payment_event_inserts(self) -> list:
        oversized_values = ("x" * 50 + " ", "😀" * 255 + " ", "y" * 256)
        return [
            (
                seq_no,
                self.any_of(None, self.rng.randrange(1300, 1500)),
                *[self.mostly(value, *oversized_values) for value in self.payment()],
            )
            for seq_no in range(300)
        ]

    def object_versions(self) -> list:
        return [
            (
                version_id,
                self.any_of(*OBJECT_KEYS, ""),
                self.instant() - timedelta(self.any_of(0, 0, 0, 29, 30, 90, 365, 600)),
                self.any_of(None, 0, self.rng.randrange(10**12)),
                self.mostly(False, True),
            )
            for version_id in self.rng.sample(range(-300, 900), 500)
        ]

    def access_log_lines(self) -> list:
        lines = [self.logged_request() for _ in range(1500)]
        return [
            (self.any_of(*TEXTS), n, line)
            for n, line in enumerate(lines + lines[:200], 1)
        ]

    def access_grants(self) -> list:
        return [
            (
                self.any_of("role", "bucket", "other"),
                self.any_of("*", "etl", "", "p"),
                self.any_of("*", "private", "analytics"),
                self.any_of("", "a", "t/1", "%", "archive/"),
                self.any_of("*", "GetObject", "PutObjectAcl"),
                self.any_of(False, True),
            )
            for _ in range(30)
        ]
