"""Generate small test tables that cover edge cases.

All data is synthetic, including the corrupted lines and payloads. Values are sampled with a fixed
seed. Most are typical values from low-cardinality pools, which produces multi-row groups and
duplicate keys; the rest are edge cases.
"""

import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import add_file, message
from tillstream import schemas

FILES_PER_TABLE = 2

_HUGE_ID = 2**53 + 1
_CUSTOMERS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 99, _HUGE_ID, _HUGE_ID - 1]
_EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "NaN",
    'a,"b"\\',
    "two\nlines",
    "x" * 3000,
    "\U0001f6cd",
    "\uffee",
]
_EDGE_CASE_NUMBER_STRINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "pending",
        "12,50",
        "$1,200.00",
        "x7",
        "7x",
        "7d",
        "0x10",
    ),
    *(
        "007",
        " 7 ",
        "7.0",
        "7.5",
        "+7",
        "-0",
        "0.7e1",
        "70E-1",
        "1e400",
        "7\n",
        "\t7",
        "\u0667",
    ),
    *(f"{_HUGE_ID}.0", str(2**31), str(2**63 - 1), str(2**63), str(-(2**63))),
]
_EDGE_CASE_TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "0000-00-00 00:00:00",
        "18/01/2025 10:00:00",
        "2025-02-30 10:00:00",
        "2025-01-18",
    ),
    *("2025-01-18 24:00:00", "2025-01-18T10:00:00+01:00", " 2025-01-18 10:00:00"),
    *(
        "2025-01-18T10:00:00.1234567",
        "2025-01-18T10:00:00.123456Z",
        "2024-03-10 02:30:00",
    ),
]
_EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "NaN",
        '"NaN"',
        '""',
        '"28"',
        '" 7 "',
        "28.0",
        "1.50",
        "-3",
        "0",
        "99999999999",
    ),
    *(
        "true",
        "[1,2]",
        '{"a":{"b":1}}',
        '"05/08/2024"',
        '"2024-02-30"',
        '"2024-2-3"',
        '"12,50"',
    ),
    *("1.2e+02", "0.0001", "7000008261.0", r'"say \"hi\" \\ ç"'),
]
_EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"plain text",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"total": 1}]',
        b"{}",
    ),
    *(
        b"\xff\xfe{}",
        b'{"invoice_no": "\xe7"}',
        b"{'total': 1}",
        b'{"total": 1} trailing',
    ),
    *(
        b'{"total": 1}{"total": 2}',
        b'{"total": 1}, {"total": 2}',
        b'{"age": tru, "total": 1}',
    ),
]
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        "28.0",
        "unknown",
        '"12,50"',
        "NaN",
        "99999999999",
        " 3",
        "+3",
        '"4"',
        "-0",
        "1e2",
    ),
    *(
        "2024-08-05",
        "31/02/2024",
        "8/13/2024",
        "5/8/24",
        '"say ""hi"", ok"',
        'stray"quote',
        "a,b",
    ),
]


class _TestDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def label(self, *labels: str):
        base_label = self.choice(labels)
        variants = [
            base_label.upper(),
            f"{base_label} ",
            unicodedata.normalize("NFD", base_label),
        ]
        return self.mostly(base_label, _EDGE_CASE_LABELS + 3 * variants)

    def invoice_line(self) -> dict:
        day = date(2023, 1, 2) + timedelta(
            weeks=self.randrange(60), days=self.choice([0, 0, 0, 5])
        )
        edge_case_prices = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -0.0,
            -4.5,
            0.25,
            4096.0,
        ]
        return {
            "invoice_no": self.mostly(f"I{self.randrange(120)}", [None, ""]),
            "customer_id": self.mostly(
                f"C{max(0, self.randrange(-20, 40))}", [None, ""]
            ),
            "gender": self.label("Female", "Male"),
            "age": self.mostly(self.randrange(18, 70), [None, -1, 0, 120, 121, 999]),
            "category": self.label("Books", "Shoes", "Toys", "Food"),
            "quantity": self.mostly(self.randrange(1, 6), [None, 0, -2]),
            "price": self.mostly(self.randrange(4, 400) / 4, edge_case_prices),
            "payment_method": self.label(*schemas.PAYMENT_METHODS.values()),
            "invoice_date": self.mostly(
                day, [None, date(1970, 1, 1), date(2024, 2, 29)]
            ),
            "shopping_mall": self.label("Bahçe Park", "Bahçe Park", "Quay"),
        }

    def export_line(self) -> str:
        row = self.invoice_line()
        day = row["invoice_date"]
        row["invoice_date"] = day and f"{day.day}/{day.month:02d}/{day.year}"
        fields = (
            "" if value is None else str(value).replace("\n", " ")
            for value in row.values()
        )
        line = ",".join(
            self.mostly(field, _EDGE_CASE_CSV_FIELDS, 0.05) for field in fields
        )
        return self.mostly(
            line, ["", " ", ",,,,,,,,,", f'"{line}', f"{line},", line[:20]]
        )

    def order(self, start: datetime, days: int) -> dict:
        subtotal = self.randrange(40, 1200) / 4
        discount = self.choice([None, None, 0.0, 2.5])
        created_at = start + timedelta(
            days=self.randrange(days), minutes=15 * self.randrange(12)
        )
        edge_case_amounts = [None, math.nan, math.inf, 0.125, -0.125, -700.0, 2e12]
        return {
            "order_id": self.mostly(self.randrange(300), [None, _HUGE_ID]),
            "created_at": self.mostly(
                created_at, [None, created_at + timedelta(microseconds=1)]
            ),
            "discount": self.mostly(discount, edge_case_amounts),
            "product_id": self.mostly(self.randrange(25), [None]),
            "quantity": self.mostly(self.choice([1, 1, 2, 3, -1, -2]), [None, 0]),
            "subtotal": self.mostly(subtotal, edge_case_amounts),
            "tax": self.mostly(1.25, edge_case_amounts),
            "total": self.mostly(subtotal - (discount or 0) + 1.25, edge_case_amounts),
            "customer_id": self.mostly(self.choice(_CUSTOMERS), [None]),
        }

    def text_order(self) -> dict:
        order = self.order(datetime(2025, 1, 17, 14), 3)
        return {
            name: self.mostly(
                None if value is None else str(value),
                (
                    _EDGE_CASE_TIMESTAMP_STRINGS
                    if name == "created_at"
                    else _EDGE_CASE_NUMBER_STRINGS
                ),
                0.15,
            )
            for name, value in order.items()
        }

    def payload(self, row: dict) -> bytes | None:
        members = []
        for name, value in row.items():
            serialized = json.dumps(
                None if value in (math.inf, -math.inf) else value, default=str
            )
            members.append(
                f'"{name}": {self.mostly(serialized, _EDGE_CASE_JSON_VALUES, 0.06)}'
            )
        for _ in range(self.mostly(0, [1, 2], 0.2)):
            key = self.choice([*row, "Price", "note", "", r"t\u006ftal"])
            members.insert(
                self.randrange(10), f'"{key}":{self.choice(_EDGE_CASE_JSON_VALUES)}'
            )
        payload = ("{" + ", ".join(self.mostly(members, [members[1:]])) + "}").encode()
        return self.mostly(
            payload,
            [*_EDGE_CASE_PAYLOADS, payload[:-1], b"\n " + payload + b" \n"],
            0.12,
        )

    def messages(self, topic: str, rows: list[dict]) -> list[tuple]:
        payloads = self.with_repeats([self.payload(row) for row in rows])
        offsets = self.sample(range(2**32 - 200_000, 2**32 + 200_000), len(payloads))
        messages = []
        for offset, payload in zip(offsets, payloads):
            delta = timedelta(
                days=self.randrange(3), seconds=7.5 * self.randrange(1500)
            )
            sent_at = self.mostly(
                datetime(2025, 1, 17, 14) + delta, [datetime(2024, 3, 10, 2, 30)]
            )
            messages.append(
                (offset, self.choice([0, 0, 1, 5]), topic, sent_at, 0, None, payload)
            )
        return messages

    def accounts(self) -> list[tuple]:
        ids = [None, 0, 1, 2, 2, 3, 4, 5, 6, 7, 7, 7, 8, _HUGE_ID]
        rows = [
            (
                id_,
                " A. Name ",
                self.choice(_EDGE_CASE_LABELS),
                self.label("Ads", "Mail"),
                state,
            )
            for id_, state in zip(ids, 3 * ["North", None, "", "007", "north"])
        ]
        return [*rows, rows[2], (None,) * len(schemas.ACCOUNTS_SCHEMA)]

    def totals_log(self) -> list[tuple]:
        rows, timestamp = [], datetime(2021, 2, 26)
        for batch_id in [*range(12), *range(0, 30, 3), 0, *range(2, 9)]:
            for _ in range(self.mostly(1, [2], 0.2)):
                timestamp += timedelta(hours=self.choice([0, 5, 9]))
                for _ in range(4):
                    total = self.mostly(
                        batch_id * 10 + self.randrange(40) / 4, [None, math.nan]
                    )
                    group_key = self.choice(["Ads", "ads", None]), self.choice(
                        ["North", None]
                    )
                    rows.append((*group_key, total, str(timestamp), batch_id))
        return [
            *rows,
            ("Ads", None, 5.0, "2021-02-30 10:00:00", 40),
            (None, None, 6.0, "soon", 1),
        ]

    def with_repeats(self, rows: list) -> list:
        rows = [*rows, *self.choices(rows, k=len(rows) // 10), *[rows[0]] * 10]
        return self.sample(rows, len(rows))


def _boundary_rows() -> dict[str, list]:
    """Return rows with data type boundary values and dates in the Julian-Gregorian cutover gap."""
    max_int = 2**31 - 1
    min_int = -(2**31)
    max_long = 2**63 - 1
    min_long = -(2**63)
    message_cases = [
        ("1969-12-31 23:59:59.5", "1969-12-31 23:59:50", 600, 3e38, 2),
        ("2025-01-01", "0001-01-01 00:00:00", 1e11, 1e-50, max_int),
        ("2025-01-01", "9000-12-30 00:00:00", -0.0, 10**30, min_int),
        ("2025-01-01", "1582-10-10 00:00:00", 1.005, 2**24 + 1, 1),
    ]
    messages = []
    for offset, (sent_at, created_at, total, price, quantity) in enumerate(
        message_cases, 2**62
    ):
        order = {
            "order_id": max_long,
            "customer_id": min_long,
            "created_at": created_at,
            "total": total,
        }
        sale = {"invoice_date": created_at[:10], "price": price, "quantity": quantity}
        messages.append(
            message(offset, sent_at, max_int, invoice_no=1e22, **order, **sale)
        )
    return {
        "shopping_history": [
            (
                "X1",
                "CX",
                "Male",
                max_int,
                "Books",
                max_int,
                1.5,
                "Cash",
                date(1, 1, 1),
                "Quay",
            ),
            (
                "X1",
                "CX",
                "Male",
                min_int,
                "Toys",
                min_int,
                2.5,
                "Cash",
                date(1582, 10, 10),
                "Quay",
            ),
            ("X2", "CY", "a\0b", 5, "Gold", 1, 3e38, "Cash", date(2023, 5, 5), "Vault"),
            ("X3", "CZ", "ß", 5, "Gold", 2, 3e38, None, date(2023, 5, 5), "Vault"),
            ("X4", "CZ", "ss", 5, "Dust", 2, 1e-45, None, date(2023, 5, 5), "Attic"),
        ],
        "shopping_csv_lines": [
            (
                "z.csv",
                max_long,
                f"a,b,c,{min_int},e\rf,{max_int},1.00000005960464477539063,h,1/1/0001,j",
            ),
            ("z.csv", 0, "a,b,c,1,e,1,1,h,31/12/9999,j\n"),
            ("z.csv", -5, 'a,b,c,1,"e\n",1,1,h,10/10/1582,j\r'),
        ],
        "shopping_messages": messages,
        "order_messages": messages,
        "order_csv_rows": [
            ("1", "0001-01-01 00:00:00", "", "", "", "", "", "1e300", str(max_long)),
            (
                "1",
                "9999-12-31 23:59:59.999999",
                "\r",
                "\\",
                '"',
                "\0",
                "#",
                "5",
                str(min_long),
            ),
            tuple(schemas.TEXT_ORDERS_SCHEMA.names),
        ],
        "order_history": [
            (
                max_long,
                datetime(1, 1, 1),
                1e308,
                max_long,
                max_int,
                1e308,
                -1e308,
                5.0,
                max_long,
            ),
            (
                min_long,
                datetime(1, 1, 1, 0, 1),
                9e14,
                min_long,
                min_int,
                9e14,
                9e14,
                -9e14,
                max_long,
            ),
            (
                1,
                datetime(1969, 12, 31, 23, 59),
                5e-324,
                min_long,
                min_int,
                5e-324,
                0.0,
                9.9e11,
                min_long,
            ),
            (1, datetime(1900, 1, 1), None, min_long, 1, 0.0, 0.0, 1e308, min_long),
        ],
        "customer_accounts": [
            (max_long, "\r", "a\r\nb", "Ads", "x"),
            (min_long, "", "", "source", "y"),
        ],
        "totals_log": [
            ("z", "z", 1e300, "", min_int),
            ("z", "z", math.inf, "9999-12-31 00:00:00", max_int),
            ("z", "y", 1e17, "0001-01-01", 0),
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write the edge case tables to `output_dir`, each split across multiple unsorted files."""
    gen = _TestDataGenerator(seed)
    header = ",".join(schemas.SHOPPING_SCHEMA.names)
    file_headers = {"b.csv": header, "B.csv": header.upper(), "ä.csv": header}
    lines = [(name, 1, text) for name, text in file_headers.items()] + [
        ("empty.csv", 1, header)
    ]
    for name in [*file_headers, "headless.csv"]:
        lines += [
            (name, line_number, gen.export_line()) for line_number in range(2, 100)
        ]
    streaming_orders = [gen.order(datetime(2025, 1, 17, 14), 3) for _ in range(300)]
    streaming_orders += [gen.text_order() for _ in range(200)]
    historical_orders = [
        gen.order(datetime(2024, month, 9, 1), 3) for month in [1, 3, 4, 7, 12] * 120
    ]
    tables = {
        "shopping_history": gen.with_repeats([gen.invoice_line() for _ in range(700)]),
        "shopping_csv_lines": gen.sample(lines, len(lines)),
        "shopping_messages": gen.messages(
            schemas.SHOPPING_TOPIC, [gen.invoice_line() for _ in range(500)]
        ),
        "order_messages": gen.messages(schemas.ORDERS_TOPIC, streaming_orders),
        "order_csv_rows": gen.with_repeats(
            [*(gen.text_order() for _ in range(500)), {}]
        ),
        "order_history": gen.with_repeats(historical_orders),
        "customer_accounts": gen.accounts(),
        "totals_log": gen.with_repeats(gen.totals_log()),
    }
    tables["customer_accounts_earlier"] = (
        tables["customer_accounts"][::2] + gen.accounts()[::3]
    )
    boundary_rows = _boundary_rows()
    for name, rows in tables.items():
        rows = rows + boundary_rows.get(name, [])
        for part in range(FILES_PER_TABLE):
            add_file(output_dir, name, rows[part::FILES_PER_TABLE])
    return str(output_dir)
