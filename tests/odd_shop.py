"""Generate a small synthetic shop dataset covering the edge cases each source table allows.

Values are sampled from short lists, so ties, duplicates and boundary values are common. One customer has a third of
the orders, enough to count as a hot key, and one order has too many lines to be collected into an array.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from custlake import schemas
from tests.helpers import make_arrow_table

HOT_CUSTOMER = 7
KNOWN_IDS = [*range(-2, 60), 2**40, 2**63 - 1]
AS_OF = datetime(2025, 6, 30)

NAMES = [
    "Ada",
    " Ada ",
    "ada",
    "Adda",
    "Åda",
    "Bo\t",
    "Bö",
    "Вера",
    "カナ",
    "A🌿",
    "",
    "  ",
    None,
]
BAD_EMAILS = ["a@bc", "nobody", "", "@x.example", "a@b@c@d", "a@b\nc", None]
EDGE_CASE_EMAILS = [
    "a@bcd",
    "a@b@c",
    "a@b  ",
    "none@shop.example",
    "none@shop.example",
    " None@Shop.example",
]
ADDRESSES = [
    "1 Elm St",
    " 1 Elm St",
    'The "Old" Mill',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "#1, rear",
    "",
    None,
]
COUNTRIES = [
    "usa",
    " U.S. ",
    "US\t",
    "gb",
    "Great Britain",
    "DEUTSCHLAND",
    "méxico",
    "日本",
    "",
    " ",
    None,
]
STATUSES = ["paid", " paid ", "Paid", "paid\t", "  ", "", None]
AMOUNTS = [
    "9.99",
    "9.99",
    "9.99",
    "0.01",
    "25.00",
    "10.01",
    "120.50",
    "3100.00",
    "0",
    "-5.00",
    None,
]
SECONDS = [0, 0, 0, 0.5, 1, 600, 600.5, 601, 14_100, 14_700, 43_200, 85_800, 86_399]


def write(output_dir, seed=11):
    generator = _ShopDataGenerator(random.Random(seed))
    for name, (schema, rows) in generator.tables().items():
        pq.write_table(
            make_arrow_table(schema, rows),
            output_dir / f"{name}.parquet",
            row_group_size=2_000,
        )
    return output_dir


class _ShopDataGenerator:
    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice

    def tables(self):
        customers = [
            self.customer(id_)
            for id_ in [*KNOWN_IDS, None]
            for _ in range(self.pick([1, 1, 2, 3]))
        ]
        customers += [(*row[:5], "2 Oak Way", *row[6:]) for row in customers[::9]]
        customers.append((HOT_CUSTOMER, "Walk", "In", "till@shop.example", *[None] * 6))
        prior_customers = [
            row if self.chance(0.8) else self.customer(self.pick([row[0], 70]))
            for row in customers[12:]
        ]
        categories = [
            (category_id, self.pick([category_id - 1, category_id // 2]), "shelf")
            for category_id in range(1, 20)
        ]
        categories += [
            (0, None, None),
            (20, 21, "x"),
            (21, 20, "x"),
            (22, 21, "y"),
            (23, 23, "z"),
            (24, 99, "lost"),
        ]
        products = [
            (n, " thing ", self.pick([*range(26), None]), self.amount(), None)
            for n in range(400)
        ]
        catalog_entries = [
            ("UserService", "customers", "BASE TABLE"),
            ("UserService", "sessions", "BASE TABLE"),
            ("userservice", "orders", "BASE TABLE"),
            ("OrderService", "orders", "BASE TABLE"),
            ("ProductService", "categories", "VIEW"),
        ]
        return {
            "raw_customers": (
                schemas.CUSTOMERS,
                self.with_copies([*customers, (None,) * 10]),
            ),
            "prior_customers": (schemas.CUSTOMERS, self.with_copies(prior_customers)),
            "customer_revisions": (
                schemas.CUSTOMER_REVISIONS,
                self.with_copies(map(self.revision, range(9_000))),
            ),
            "raw_orders": (
                schemas.ORDERS,
                self.with_copies(self.order(12_000) for _ in range(12_000)),
            ),
            "order_updates": (
                schemas.ORDER_UPDATES,
                self.with_copies(map(self.update, range(300))),
            ),
            "raw_order_lines": (
                schemas.ORDER_LINES,
                self.with_copies(map(self.line, range(4_000))),
            ),
            "raw_products": (schemas.PRODUCTS, products),
            "raw_categories": (schemas.CATEGORIES, categories),
            "support_docs": (
                schemas.SUPPORT_DOCS,
                [(n, self.customer_id(), self.ticket()) for n in range(400)],
            ),
            "campaign_docs": (
                schemas.CAMPAIGN_DOCS,
                [(n, self.customer_id(), self.contact()) for n in range(900)],
            ),
            "source_catalog": (schemas.SOURCE_CATALOG, catalog_entries),
        }

    def chance(self, probability):
        return self.random.random() < probability

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def customer_id(self):
        """Sample a customer ID. Most IDs are rare, so those customers stay inactive long enough to churn."""
        if self.chance(0.02):
            return self.pick([*KNOWN_IDS, 70, 71])
        return self.pick(
            [
                HOT_CUSTOMER,
                HOT_CUSTOMER,
                HOT_CUSTOMER,
                1,
                2,
                27,
                self.random.randrange(100, 400),
                None,
            ]
        )

    def time(self, lookback_days=1_200):
        if self.chance(0.02):
            return self.pick(
                [
                    datetime(1969, 12, 31, 23, 55),
                    datetime(1970, 1, 1),
                    datetime(2099, 12, 31),
                ]
            )
        days_ago = (
            self.pick([-1, 0, 1, 7, 30, 90, 91, 365, 366])
            if self.chance(0.25)
            else self.random.randrange(lookback_days)
        )
        return AS_OF - timedelta(days=days_ago, seconds=-self.pick(SECONDS))

    def amount(self):
        amount = self.pick(AMOUNTS)
        return amount and Decimal(amount)

    def customer(self, customer_id):
        personal_email = f"User{self.random.randrange(150)}@shop.example "
        email = self.pick(
            [
                personal_email,
                personal_email,
                self.pick(EDGE_CASE_EMAILS),
                self.pick(EDGE_CASE_EMAILS),
                self.pick(BAD_EMAILS),
            ]
        )
        phone = self.pick(
            [
                f"+1 (555) {self.random.randrange(100, 200)}",
                "0000000",
                "12-34",
                "５５５",
                "none",
                None,
            ]
        )
        location = (
            self.pick(["Lorn", "Lorn\xa0", None]),
            self.pick([" LO", ""]),
            self.pick([501, 501, 99_999, 0, None]),
        )
        names = self.pick(NAMES), self.pick(NAMES)
        return (
            customer_id,
            *names,
            email,
            phone,
            self.pick(ADDRESSES),
            *location,
            self.pick(COUNTRIES),
        )

    def order(self, n_order_ids):
        order_id = (
            self.random.randrange(n_order_ids)
            if self.chance(0.97)
            else self.pick([None, 2**62])
        )
        placed_at = self.time() if self.chance(0.97) else None
        return (
            order_id,
            self.customer_id(),
            placed_at,
            self.pick(STATUSES),
            self.amount(),
        )

    def change_kind(self):
        return self.pick(["insert", "update", "update", "delete", "DELETE"])

    def revision(self, revision_id):
        details = (
            self.pick(["Ada", " Ada", None]),
            "Vale",
            self.pick(["A@x", "a@x "]),
            *[None] * 5,
            "usa",
        )
        return (
            revision_id,
            self.customer_id(),
            self.change_kind(),
            self.time(),
            *details,
        )

    def update(self, update_id):
        return (
            update_id,
            self.pick([-1, 2, 10]),
            self.change_kind(),
            self.time(3),
            *self.order(120),
        )

    def line(self, line_id):
        if line_id < 800:
            return (line_id, 5, self.random.randrange(420), 1, self.amount())
        order_id = self.pick([*range(900), None, -1])
        product_id = self.pick([*range(30), None, 999])
        return (
            line_id,
            order_id,
            product_id,
            self.pick([1, 1, 1, 2, 0, -1, None]),
            self.amount(),
        )

    def stamp(self):
        if self.chance(0.85):
            return self.time(60).isoformat(timespec="seconds")
        return self.pick(
            [
                "2025-02-30T00:00:00",
                "2025-06-01 10:00:00",
                "2025-06-01T10:00:00Z",
                "",
                1_700_000_000,
            ]
        )

    def ticket(self):
        def generate_message():
            fields = {
                "sender": self.pick(["agent", "customer", "Agent", 1]),
                "at": self.stamp(),
            }
            return self.pick(
                [{**fields, "text": self.pick(['a "b"\n😕', "", 5, None])}] * 8
                + [{}, None, "hello"]
            )

        return self.document(
            opened_at=self.stamp(),
            closed_at=self.stamp(),
            channel=self.pick(["chat", " Chat ", "mail", 3]),
            topic=self.pick(["billing", " Billing", ["billing"]]),
            priority=self.pick(
                [1, 2, 3, 4, 2.5, "high", "normal", "low", "High", "1", True]
            ),
            rating=self.pick([1, 4.5, 5.0, "5"]),
            escalated=self.pick([True, False, "true", 1]),
            agent=self.pick([{"team": "amber", "tier": 1}, {"team": 7}, {}, "amber"]),
            tags=self.pick([["a", "b"], [], ["a", 1, None, "", ["c"]], "a,b", "", 5]),
            messages=self.pick(
                [[generate_message() for _ in range(self.random.randrange(5))]] * 9
                + ["none"]
            ),
        )

    def contact(self):
        responses = [
            {"type": self.pick(["open", "click", "Click", "bounce", 1])},
            self.pick(["open", None, {}]),
        ]
        return self.document(
            campaign=self.pick(["spring", "spring", "Spring", "été", "", 7]),
            channel=self.pick(["sms", " SMS ", "post", False]),
            sent_at=self.stamp(),
            holdout=self.pick([False, False, False, True, "true"]),
            cost=self.pick(
                [0.02, 1, 0.125, "0.125", "-1.005", "n/a", "1e2", " 1", 1e15, True]
            ),
            offer=self.pick([{"code": "X", "percent": 5}, {"code": 1}, "X"]),
            responses=self.pick(
                [responses] * 6 + [[], [{"type": "unsubscribe"}], {"type": "open"}]
            ),
        )

    def document(self, **attributes):
        payload = {
            name: value if self.chance(0.95) else None
            for name, value in attributes.items()
            if self.chance(0.92)
        }
        text = json.dumps(
            payload,
            ensure_ascii=self.chance(0.5),
            sort_keys=self.chance(0.5),
            indent=self.pick([None, 1]),
        )
        invalid_documents = [
            None,
            "",
            "[]",
            "5",
            "null",
            text[:-3],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
            "{'a': 1}",
        ]
        return (
            self.pick([text, f" {text}\n"])
            if self.chance(0.9)
            else self.pick(invalid_documents)
        )
