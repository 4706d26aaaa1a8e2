"""Generate a small random shop dataset covering edge cases and invalid data.

All names, addresses and passwords are synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import date
from decimal import Decimal

from tests.support import timestamp_at, page, make_snapshot

LARGE_ID = 2**62
PRODUCT_IDS = [*range(-2, 22), LARGE_ID + 1, LARGE_ID + 2]
USER_IDS = [*range(0, 24), LARGE_ID + 3]
CART_IDS = [*range(-3, 150), LARGE_ID + 4]

TEXTS = [
    "tools",
    "Tools",
    " tools",
    "",
    "café ☕",
    'say "hi"\n',
    "back\\slash",
    "Ωμέγα",
    "😀" * 50,
]
EDGE_CASE_NUMBERS = ["7", " 2.5 ", 1.005, -1.005, 4.5, -4.5, "1e0", 0, None]
EDGE_CASE_TEXTS = [*TEXTS, None, 12, True, [1, "a"], {"a": None}]
INVALID_NUMBERS = ["n/a", "", True, [1], {"a": 1}, 1e30, "9" * 45]
INVALID_RECORDS = [
    None,
    5,
    "text",
    '{"id": 1}',
    [{"id": 1}],
    {},
    {"ID": 1},
    {"id": None},
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '"text"',
    '{"users": [{"id": 1}',
    '{"total": 1} x',
]


class _ShopDataGenerator(random.Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def hot(self, ids):
        """Sample an id with skew: about a third of all references go to one hot key."""
        return 1 if self.random() < 1 / 3 else self.choice(ids)

    def money(self, max_cents=5000):
        return self.maybe(
            Decimal(
                self.choice([0, 1000, self.randint(-max_cents // 9, max_cents)])
            ).scaleb(-2)
        )

    def instant(self):
        return timestamp_at(
            days=-self.choice([0, 1, 6, 7, 13, 14, 29, 30, 31, 95, 400]),
            minutes=self.choice([-1, 0, 700]),
        )

    def product(self, product_id):
        payload = {
            "tags": self.choice([None, "one", [], ["b", None, "a", "b", "É", ""]]),
            "dimensions": self.choice(
                [
                    None,
                    3,
                    {
                        "width": 2,
                        "height": "1.5",
                        "depth": self.choice([4.5, "deep", None]),
                    },
                ]
            ),
            "reviews": self.choice(
                [None, {}, [None, {"rating": None}], [{"rating": 4}, {"rating": 1}, 7]]
            ),
        }
        return {
            "product_id": product_id,
            **{
                name: self.maybe(self.choice(TEXTS))
                for name in ("title", "description", "category", "brand", "sku")
            },
            "price": self.money(),
            "discount_percentage": self.money(),
            "rating": self.maybe(Decimal("4.50")),
            "stock": self.maybe(self.randint(-5, 60)),
            "raw_json": self.choice(
                [json.dumps(payload)] * 6 + INVALID_JSON_OBJECTS[1:4]
            ),
            "ingested_at": self.maybe(self.instant()),
        }

    def user(self, user_id):
        contact_id = self.randint(1, 30)
        return {
            "user_id": user_id,
            **{
                name: self.maybe(self.choice(TEXTS))
                for name in (
                    "first_name",
                    "last_name",
                    "address_city",
                    "address_country",
                )
            },
            "email": self.choice(
                [
                    None,
                    " ",
                    f"é{contact_id}@x.example",
                    f"É{contact_id}@x.example",
                    f" é{contact_id}@X.example",
                ]
            ),
            "phone": self.choice(
                [None, "n/a", f"+9 {self.randint(1, 15)}", f"9-{self.randint(1, 15)}"]
            ),
            "birth_date": self.maybe(date(1990, 1, 31)),
            "raw_json": json.dumps({"id": user_id, "retired": None}),
            "ingested_at": self.instant(),
        }

    def cart(self, cart_id):
        payloads = [json.dumps({"products": [None] * size}) for size in range(6)]
        return {
            "cart_id": cart_id,
            "user_id": self.maybe(self.hot(USER_IDS), 0.95),
            "total": self.money(),
            "discounted_total": self.money(),
            "total_products": self.maybe(self.randint(0, 2)),
            "total_quantity": self.maybe(self.randint(0, 3)),
            "raw_json": self.choice(
                [*payloads, "{}", '{"products": "[1]"}', "[]", "{"]
            ),
            "ingested_at": self.maybe(self.instant()),
        }

    def line(self, cart_id, line_number):
        return {
            "cart_id": cart_id,
            "line_number": line_number,
            "product_id": self.choice([self.hot(PRODUCT_IDS), self.randint(2, 5)]),
            "title": self.maybe(self.choice(TEXTS)),
            "quantity": self.maybe(self.randint(-2, 9)),
            **{
                name: self.money()
                for name in (
                    "price",
                    "total",
                    "discount_percentage",
                    "discounted_total",
                )
            },
            "ingested_at": self.maybe(self.instant()),
        }

    def log_row(self, log_id):
        finished_at = timestamp_at(
            days=self.choice([-60, -1]),
            minutes=30 * self.randint(0, 60),
            microseconds=self.randint(0, 1),
        )
        return {
            "log_id": log_id,
            "source_name": self.choice(
                ["shop_carts_api", "shop_carts_api", "Shop_carts_api"]
            ),
            "target_table": self.choice(
                ["raw.raw_carts", "staging.raw_users", "old.raw_products"]
            ),
            "status": self.choice(
                ["SUCCESS"] * 5 + ["FAILED"] * 3 + ["success", "FAILED "]
            ),
            "rows_loaded": self.choice([0, 49, 50, 100, 100, 200, 201, 2**31 - 1]),
            "started_at": finished_at,
            "finished_at": finished_at,
        }

    def record(self, ids, numeric_fields, text_fields, **extra_fields):
        """Generate a source record with valid edge-case values and occasional invalid data."""
        record = {"id": self.choice([int, int, str])(self.hot(ids)), **extra_fields}
        record |= {
            name: self.choice(EDGE_CASE_NUMBERS)
            for name in numeric_fields
            if self.random() < 0.6
        }
        record |= {
            name: self.choice(EDGE_CASE_TEXTS)
            for name in text_fields
            if self.random() < 0.6
        }
        fault_draw = self.random()
        if fault_draw < 0.012:
            return self.choice(INVALID_RECORDS)
        if fault_draw < 0.03:
            record[self.choice(["id", *numeric_fields])] = self.choice(INVALID_NUMBERS)
        elif fault_draw < 0.04 and text_fields:
            record[self.choice(text_fields)] = "😀" * 256
        return record

    def landed(self, entity):
        if entity == "products":
            return self.record(
                PRODUCT_IDS, ["price", "rating", "stock"], ["category", "brand"]
            )
        if entity == "carts":
            numeric_fields = ["price", "quantity", "total", "discountedTotal"]
            items = [
                self.record(PRODUCT_IDS, numeric_fields, ["title"])
                for _ in range(self.randint(0, 3))
            ]
            items = self.choice([items] * 6 + [None, {"id": 1}])
            return self.record(
                CART_IDS,
                ["total"],
                [],
                products=items,
                userId=self.maybe(self.hot(USER_IDS)),
            )
        birth_date = self.choice(
            ["1996-5-30", "2000-02-29", None] * 20 + ["1999-2-29", "5/30/1996"]
        )
        return self.record(
            USER_IDS,
            ["age"],
            ["firstName", "lastName", "gender", "email", "password", "Password"],
            birthDate=birth_date,
            address=self.choice(
                [
                    None,
                    "nowhere",
                    {"city": self.choice(EDGE_CASE_TEXTS), "country": "Ur"},
                ]
            ),
            locker=self.choice([None, [{"password": None}], '{"password":1}']),
        )

    def pages(self, entity):
        pages = []
        for pull_id in range(1, 41):
            sizes = [self.randint(1, 3) for _ in range(self.randint(0, 3))]
            total = self.choice(
                [sum(sizes), str(sum(sizes)), 100 * len(sizes), 101, 999, None, "many"]
            )
            page_requests = [(100 * n, size) for n, size in enumerate([*sizes, 0, 1])]
            for skip, size in page_requests + self.choice(
                [[]] * 5 + [[(50, 1)], [(-100, 1)]]
            ):
                for _ in range(self.choice([1] * 12 + [0, 2, 2])):
                    records = [self.landed(entity) for _ in range(size)]
                    response = page(entity, len(pages), pull_id, skip, records, total)
                    response["fetched_at"] = timestamp_at(
                        minutes=20 * self.randint(0, 12)
                    )
                    if self.random() < 0.04:
                        response["http_status"] = self.choice([None, 500])
                    if self.random() < 0.08:
                        response["body"] = self.choice(
                            [*INVALID_JSON_OBJECTS, "{}", f'{{"{entity}": 3}}']
                        )
                    pages += [response] * self.choice([1, 1, 1, 3])
        return pages

    def snapshots(self):
        snapshots = []
        for snapshot_id in range(1, 41):
            users = [self.landed("users") for _ in range(self.randint(0, 4))]
            declared_count = self.choice(
                [len(users)] * 6 + [str(len(users)), 9, None, "all"]
            )
            snapshot = make_snapshot(snapshot_id, users, declared_count) | {
                "landed_at": self.instant()
            }
            if self.random() < 0.15:
                snapshot["body"] = self.choice([*INVALID_JSON_OBJECTS, "{}"])
            snapshots += [snapshot] * self.choice([1, 1, 2])
        return snapshots


def generate_edge_case_tables(seed=0):
    """Return shuffled rows for every table, including some orphaned foreign keys."""
    generator = _ShopDataGenerator(seed)
    line_numbers = [1, 2, 3, 4, 5, 6, 300, 900]
    tables = {
        "raw_products": [generator.product(key) for key in PRODUCT_IDS if key % 7],
        "raw_users": [generator.user(key) for key in USER_IDS if key % 5 != 3],
        "raw_carts": [generator.cart(key) for key in CART_IDS if key % 11],
        "raw_cart_items": [
            generator.line(key, n)
            for key in CART_IDS
            for n in line_numbers[: generator.randint(0, 8)]
        ],
        "raw_api_ingestion_log": [generator.log_row(3 * key) for key in range(300)],
        "product_pages": generator.pages("products"),
        "cart_pages": generator.pages("carts"),
        "user_pages": generator.pages("users"),
        "user_snapshots": generator.snapshots(),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
