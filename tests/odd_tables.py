"""Small edge-case tables with nulls, duplicates, boundary values and skewed keys.

All names, addresses, contact details and corrupted fields are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from orderloom.schemas import ORDER_HEADERS, ORDER_LINES

BIG_ID = 2**33
SKEWED_ORDER_ID = BIG_ID + 1

CITIES = [
    "Ostby",
    "ostby",
    "Ostby ",
    " Ostby",
    "New  Holt",
    "New Holt",
    "Ré",
    "RÉ",
    "Ré",
    "A/B; C",
    "0042",
]
CITIES += [
    "L'Isle, Upper",
    'The "Old" Mill',
    "50%=half",
    "back\\slash",
    "_hidden.",
    "x" * 130,
    "null",
    " ",
    "",
]
STATES = ["QK", "qk", "QK ", "ZG", ""]
PAYMENT_TYPES = ["CARD", " card ", "DEBIT", "WALLET", "TRANSFER", "CASH", "other", ""]
PRICES = [
    0.0,
    -0.0,
    0.504,
    1.005,
    2.5,
    -2.5,
    19.99,
    20.0,
    200.0,
    200.01,
    599.99,
    600.0,
    -100.0,
    100.0,
    4999.995,
]
UNITS = [1, 1, 2, 3, 4, 12, 0, -1, 2**31 - 1]
BAD_FIELDS = [
    "N/A",
    "NULL",
    "NaN",
    "$12.50",
    "12d",
    "1.2.3",
    "0000-00-00",
    "2023-02-30",
    "31/12/2023",
    "2023-1-5",
]
BAD_FIELDS += [
    "99999999999999999999",
    "3000000000",
    "+7",
    "7.",
    ".5",
    "-",
    "1.0",
    "2023",
    "٣",
    '"',
    "#",
]
NOTES = [
    "",
    " ",
    "   ",
    " a  b  ",
    "a a a",
    "A a",
    "tab\there",
    "no\xa0break\xa0",
    "é é 📦",
    "\t",
    "a " * 400,
]


class _RandomDataGenerator(Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.06 else value

    def among(self, values: list) -> object:
        return self.maybe(self.choice(values))

    def skewed_id(self, count: int) -> int:
        """Return a random ID, with one hot key accounting for about a third of the results."""
        return BIG_ID + (1 if self.random() < 1 / 3 else self.randrange(count))

    def day(self) -> date:
        year = self.choice([2022, 2023, 2024])
        month = self.choice([1, 6, 7, 11, 12])
        return date(year, month, self.choice([1, 2, 8, 9, 15, 28, 29, 30]))

    def some_of(self, values: list) -> list | None:
        return self.maybe(
            [self.among(values) for _ in range(self.choice([0, 1, 2, 7]))]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 30
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "order_lines": rng.with_repeats([_make_line(rng) for _ in range(900)])
        + [{}, {}],
        "order_headers": rng.with_repeats([_make_order(rng) for _ in range(200)])
        + [{}, {}],
        "order_line_files": _make_delivered_lines(
            rng, [_make_line(rng) for _ in range(300)], ORDER_LINES.names
        ),
        "order_files": _make_delivered_lines(
            rng, [_make_order(rng) for _ in range(200)], ORDER_HEADERS.names
        ),
        "order_changes": rng.with_repeats([_make_change(rng, i) for i in range(200)]),
        "billing_orders": [_make_billing_record(rng, i) for i in range(200)],
        "customer_profiles": [_make_profile(rng, i) for i in range(1, 120)],
        "note_lines": [
            {
                "file_name": f"notes_{i % 3}.txt",
                "line_no": i // 3 + 1,
                "line_text": rng.choice(NOTES),
            }
            for i in range(90)
        ],
    }


def _make_line(rng: _RandomDataGenerator) -> dict:
    units = rng.choice(UNITS)
    unit_price = rng.choice([0.0, 0.25, 1.0, 1.0, 1.5, 1.5, 2.0, 6.0, 150.0])
    has_consistent_total = units < 100 and rng.random() < 0.7
    return {
        "order_line": rng.maybe(rng.skewed_id(700)),
        "order_id": rng.maybe(rng.skewed_id(180)),
        "product_id": rng.maybe(9 if rng.random() < 1 / 3 else rng.randrange(-1, 12)),
        "ship_date": rng.maybe(rng.day()),
        "bill_date": rng.maybe(rng.day()),
        "unit_price": rng.maybe(unit_price),
        "num_units": rng.maybe(units),
        "total_price": rng.maybe(
            units * unit_price if has_consistent_total else rng.choice(PRICES)
        ),
    }


def _make_order(rng: _RandomDataGenerator) -> dict:
    return {
        "order_id": rng.maybe(
            SKEWED_ORDER_ID if rng.random() < 0.12 else BIG_ID + rng.randrange(20, 200)
        ),
        "customer_id": rng.maybe(rng.skewed_id(140)),
        "campaign_id": rng.among([1, 1, 2, 3]),
        "order_date": rng.maybe(rng.day()),
        "city": rng.among(CITIES),
        "state": rng.among(STATES),
        "zip_code": rng.among(["00501", "99950", ""]),
        "payment_type": rng.among(PAYMENT_TYPES),
        "total_price": rng.among(PRICES),
        "num_order_lines": rng.among([-1, 0, 1, 2, 3, 40]),
        "num_units": rng.among([-1, 0, 1, 1, 3]),
    }


def _make_change(rng: _RandomDataGenerator, change_id: int) -> dict:
    is_delete = rng.random() < 0.3
    return ({} if is_delete else _make_order(rng)) | {
        "change_id": change_id,
        "order_id": (
            SKEWED_ORDER_ID
            if rng.random() < 1 / 3
            else BIG_ID + rng.randrange(150, 220)
        ),
        "change_type": "delete" if is_delete else "upsert",
        "changed_at": datetime(2024, 3, 10, 2, 30)
        + timedelta(microseconds=rng.randrange(6)),
        "received_at": datetime(2024, 4, 1) + timedelta(hours=rng.randrange(100)),
    }


def _make_delivered_lines(
    rng: _RandomDataGenerator, rows: list[dict], columns: list[str]
) -> list[dict]:
    header = "\t".join(columns)
    raw_lines = [header, "", "  ", "\t\t"]
    for row in rng.with_repeats(rows):
        fields = ["" if row[name] is None else str(row[name]) for name in columns]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
        raw_lines.append(
            "\t".join(
                rng.choice(
                    [fields] * 12
                    + [fields[:3], [*fields, ""], [*fields, "extra " * 50]]
                )
            )
        )
    rng.shuffle(raw_lines)
    header_variants = [[header], [header.upper()], ["a\tb"], [], [""]]
    files = [
        variant + raw_lines[i :: len(header_variants)]
        for i, variant in enumerate(header_variants)
    ] + [[header]]
    return [
        {"file_name": f"delivery {i}.txt", "line_no": line_no, "raw_line": text}
        for i, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_billing_record(rng: _RandomDataGenerator, record_id: int) -> dict:
    def make_invoice() -> dict | None:
        dates = [
            "29/02/2024",
            "01/02/2024",
            "31/12/2023",
            "29/02/2023",
            "12/31/2023",
            "2024-02-01",
            "1/2/2024",
            "",
        ]
        return rng.maybe(
            {
                "invoice_id": rng.maybe(f"INV-{rng.skewed_id(90)}"),
                "invoice_date": rng.among([*dates, "01/02/2024 ", "01/02/0000"]),
                "client_name": rng.among(["Ann Ode", "ANN ODE", " Ann Ode", ""]),
                "taxes": rng.among([0.0, 1.0, 17.5, 35.0]),
            }
        )

    product = {
        "billing_schema": make_invoice(),
        "product_id": rng.among(["P1", ""]),
        "quantity": rng.among([1, 1, -1, 3]),
        "unit_price": rng.among(PRICES),
    }
    return {
        "record_id": record_id,
        "invoice": make_invoice(),
        "product": rng.maybe(product),
    }


def _make_profile(rng: _RandomDataGenerator, id_offset: int) -> dict:
    email = rng.choice(["{}@mail.example", " {}@MAIL.example ", "{}", "", " "]).format(
        rng.randrange(40)
    )
    contact = {
        rng.choice(["email"] * 5 + ["Email"]): rng.maybe(email),
        "phone": rng.maybe(
            "office" if rng.random() < 1 / 3 else str(rng.randrange(90))
        ),
    }
    places = [
        (key, rng.some_of(CITIES))
        for key in rng.sample(["cities", "states", "other"], rng.randrange(4))
    ]
    return {
        "customer_id": BIG_ID + id_offset,
        "full_name": rng.among(["Ann Ode", "Al", "", "📦📦📦📦x", "Zoë Vel ", "a,b)"]),
        "age": rng.among([0, 41]),
        "is_active": rng.among([True, False]),
        "account_kind": rng.among(["home", ""]),
        "tags": rng.some_of(["gift", "gift", "Gift", " gift", "news", ""]),
        "pack_sizes": rng.some_of([1, -3, 2**31 - 1]),
        "contact": rng.maybe(list(contact.items())[: rng.choice([0, 2, 2, 2, 2])]),
        "places": rng.maybe(places),
    }
