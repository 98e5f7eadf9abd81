"""Generate small edge-case tables: nulls, duplicate and skewed keys, ties, cycles and malformed JSON.

All people, shops, addresses and corrupted text are synthetic test data.
"""

import json
import random
from datetime import timedelta, timezone
from decimal import Decimal

from tests.snapshots import at

ENTITIES = ["customer", "products", "orders"]
SHOPS = ["big"] * 6 + ["small", "small", "Big", "../up", "", "schön", None]
UNEXPECTED_STATUSES = ["failed", "Retry", "synced ", ""]
STATUSES = ["not synced", "syncing", "synced", "retry", None] * 3 + UNEXPECTED_STATUSES
TEXTS = [
    "plain",
    "",
    " pad ",
    'q"uo\\te',
    "two\nlines\ttab",
    "ünï 🙂 \u2028",
    "\x01",
    "{}",
    None,
]
MIRROR_ENTITIES = (
    ["account"] * 8 + ["order"] * 3 + ["product", "case", "Bad/../Name", ""]
)
PROPERTY_NAMES = [
    "Name",
    "name",
    "a",
    "a b",
    "a!",
    'q"',
    "é",
    "\uffff",
    "🙂",
    "",
    "x.y",
    "Points__c",
]

# Valid and invalid JSON literals for each field type.
NUMBERS = [
    "1",
    "1.0",
    "1.50",
    "-0",
    "-0.0",
    "1.2E1",
    "5e-3",
    "0e99",
    "1e30",
    "0." + "3" * 45,
]
NESTED_JSON_VALUES = [
    '{"b": 1.0, "a": [ 1e2, {"z":null,"y":"\\u00e9"} ]}',
    '{"k":1,"k":2}',
    "[]",
    "{ }",
]
FLAGS = ["true", "false", "false", "null", '"ON"', '"off"', "1", "0", '"Y"', '"F"']
AMOUNTS = [
    "1",
    '"2.5"',
    "0.005",
    "-0.005",
    '"1.2E1"',
    "9999999999.994",
    "null",
    "1e-50",
]
INVALID_VALUES = {
    "date": [
        '"2024-02-30T00:00:00Z"',
        '"2024-01-01"',
        '"2024-01-01T00:00:00"',
        '""',
        "5",
        "[]",
    ]
    + [
        '"2024-01-01T00:00:00Z\\n"',
        '"2024-01-01T00:00:00.1234567Z"',
        '"2024-01-01T00:00:60Z"',
    ],
    "flag": ['"maybe"', '" true"', "2", '""', "1.0"],
    "number": [
        '"1,5"',
        '""',
        '"+1"',
        '"01"',
        '".5"',
        '" 1"',
        "true",
        "1e19",
        "{}",
        '"NaN"',
    ]
    + ["9223372036854775807.5"],
    "integer": ["1.0", '"1e2"', "9223372036854775808", '"x"'],
    "amount": ["9999999999.995", '"1,5"', "false"],
}
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[1] x",
    "[]]",
    "[1,]",
    "[NaN]",
    "['a']",
    '["a\tb"]',
    "a=1",
    "\ufeff[]",
]
WRONG_SHAPE_BODIES = [
    "null",
    "7",
    '"[]"',
    "{}",
    "[]",
    " [ ] ",
    "[1]",
    "[null]",
    "[[]]",
    "[{}]",
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self):
        return {
            "buffer_customers": [self.customer(row_id) for row_id in range(220)],
            "buffer_products": [self.product(row_id) for row_id in range(60)],
            "buffer_orders": self.orders(),
            "buffer_lineitems": [
                self.item(i) for i in self.random.sample(range(5000), 1500)
            ],
            "mirror_records": self.mirror_records(),
            "mirror_requests": self.log(600, self.mirror_request),
            "webhook_requests": self.log(500, self.webhook),
            "failure_reports": self.with_copies(self.log(250, self.failure_report)),
            "delivery_acks": self.with_copies([self.ack() for _ in range(700)]),
            "poll_requests": self.polls(),
        }

    def one_of(self, *choices):
        return self.random.choice(choices)

    def chance(self, probability):
        return self.random.random() < probability

    def number_below(self, limit):
        """Return the hot key 1 a third of the time, otherwise a random integer below ``limit``."""
        return 1 if self.chance(1 / 3) else self.random.randrange(limit)

    def or_null(self, value):
        return None if self.chance(0.08) else value

    def version(self):
        """Return a modification timestamp drawn from a small set so that ties are common."""
        hours = self.one_of(-473_000, -60, -45, -45, -6, -1, 0, 0, 1, 30, 200)
        return at(hours=hours, microseconds=self.one_of(0, 0, 0, -1, 1, 999_999))

    def arrival(self):
        """Return an arrival timestamp on or near the time boundaries used by the jobs."""
        hours = self.one_of(0, 0, 1, 2, 3, 24, 25, 168, 336, 504, 600)
        minutes = self.one_of(0, 0, 10, 30, 40)
        micros = self.one_of(0, 0, -1, 1, 1500)
        return at(hours=hours, minutes=minutes, microseconds=micros)

    def amount(self):
        return self.or_null(
            Decimal(self.one_of("0.00", "1.50", "3.00", "-2.25", "9999999999.99"))
        )

    def email(self):
        address = f"user{self.number_below(120)}@shop.example"
        return self.one_of(
            *[address] * 8, address.upper(), f" {address} ", "É@x", "é@x", "", None
        )

    def sku(self):
        return self.or_null(
            self.one_of(*["SKU-"] * 3, "sku-") + str(self.number_below(20))
        )

    def buffer_row(self, row_id):
        return {
            "heroku_id": row_id,
            "shop": self.one_of(*SHOPS),
            "sync_status": self.one_of(*STATUSES),
            "last_modified_date": self.or_null(self.version()),
            "last_synced_date": self.one_of(None, self.version(), self.version()),
        }

    def customer(self, row_id):
        digits = self.random.randrange(300)
        return self.buffer_row(row_id) | {
            "email": self.email(),
            "first_name": self.one_of(*TEXTS),
            "phone": self.one_of(
                f"+999 {digits}", f"(999)-{digits}", "n/a", "٣", None, None
            ),
            "accepts_marketing": self.one_of(True, False, None),
            "total_spent": self.amount(),
            "note": self.one_of(*TEXTS),
        }

    def product(self, row_id):
        details = {
            "title": self.one_of(*TEXTS),
            "price": self.amount(),
            "inventory_quantity": -3,
        }
        return self.buffer_row(row_id) | {"sku": self.sku()} | details

    def order(self, row_id):
        return self.buffer_row(row_id) | {
            "id": self.or_null(1 if row_id % 20 == 0 else self.random.randrange(170)),
            "shopify_id": self.or_null(self.number_below(200)),
            "email": self.email(),
            "created_at": self.or_null(at(days=-self.random.randrange(14))),
            "total_price": self.amount(),
            "note": self.one_of(*TEXTS),
        }

    def orders(self):
        rows = [self.order(row_id) for row_id in range(240)]
        for row, status in zip(rows[100:], ["retry", "retry", None]):
            row |= {
                "shop": "big",
                "id": 1,
                "sync_status": status,
            }  # Match the line items' hot join key.
        return rows

    def item(self, item_id):
        return {
            "id": item_id,
            "order_id": self.or_null(self.number_below(200)),
            "shop": self.one_of(*SHOPS),
            "sku": self.sku(),
            "title": self.one_of(*TEXTS),
            "quantity": self.or_null(self.one_of(1, 1, 2, -1, 2**31 - 1)),
            "price": self.amount(),
        }

    def string(self, value):
        return json.dumps(value, ensure_ascii=self.chance(0.5))

    def date(self):
        zone = timezone(timedelta(minutes=self.one_of(0, 0, 120, -330)))
        text = self.version().astimezone(zone).isoformat()
        formatted = self.one_of(
            text, text[:-3] + text[-2:], text.replace("+00:00", "Z")
        )
        return self.or_null(f'"{formatted}"')

    def any_value(self):
        return self.one_of(
            self.string(self.one_of(*TEXTS)),
            self.one_of(*NUMBERS, *NESTED_JSON_VALUES, *FLAGS),
        )

    def loose_id(self):
        n = self.number_below(250)
        scientific = f'"{n}0E-1"' if n else "-5E-1"
        return self.one_of(f"{n}", f'"{n}.0"', f"{n}.5", f"{n}.49", scientific, None)

    def json_object(self, fields, keep=()):
        """Build a JSON object, randomly duplicating keys and omitting fields not in ``keep``.

        Field values must be JSON text or None.
        """
        members = []
        for name, value in fields.items():
            if name in keep or self.chance(0.85):
                values = [self.any_value()] * self.chance(0.05) + [value or "null"]
                members += [
                    self.string(name) + self.one_of(":", " :\n") + v for v in values
                ]
        return "{" + self.one_of(",", ", ").join(members) + "}"

    def json_array(self, element_factory):
        return (
            "["
            + " ,".join(element_factory() for _ in range(self.one_of(1, 1, 1, 2, 3)))
            + "]"
        )

    def misfit(self, **field_types):
        """Occasionally return one field with an invalid value for its type, otherwise an empty dict."""
        name, field_type = self.one_of(*field_types.items())
        return (
            {name: self.one_of(*INVALID_VALUES[field_type])}
            if self.chance(0.07)
            else {}
        )

    def record_id(self):
        number = self.number_below(70)
        return self.one_of(
            *[f'"R{number}"'] * 12, f'"r{number}"', "1.50", '"1.50"', '""', "[1, 2]"
        )

    def record(self, record_id, **overrides):
        fields = {
            "Id": record_id,
            "CreatedDate": self.date(),
            "LastModifiedDate": self.date(),
            "IsDeleted": self.one_of(*FLAGS),
            **{
                name: self.any_value() for name in self.random.sample(PROPERTY_NAMES, 3)
            },
        }
        invalid_fields = self.misfit(
            CreatedDate="date", LastModifiedDate="date", IsDeleted="flag"
        )
        return self.json_object(
            fields | invalid_fields | overrides, keep=["Id", *overrides]
        )

    def mirror_row(self, sandbox, entity, record_id, **overrides):
        return {
            "sandbox": sandbox,
            "entity": entity,
            "id": record_id,
            "created_date": self.or_null(self.version()),
            "last_modified_date": self.or_null(self.version()),
            "properties": self.record(self.string(record_id), **overrides),
            "is_deleted": self.one_of(*[False] * 8, True, None),
        }

    def mirror_records(self):
        rows = []
        for _ in range(260):
            foreign_keys = self.random.sample(
                ["ParentId", "AccountId", "OrderId"], self.one_of(0, 1, 2)
            )
            overrides = {name: self.record_id() for name in foreign_keys} | {
                "HerokuId__c": self.one_of(
                    self.loose_id(), self.loose_id(), self.any_value()
                ),
                "Email__c": self.string(self.email()),
                "Sku__c": self.string(self.sku()),
                "OptIn__c": self.any_value(),
                "Address": self.one_of(
                    f'{{"city": {self.any_value()}}}', '"{\\"city\\":1}"', "[]"
                ),
            }
            record_id = self.one_of(
                *[f"R{self.random.randrange(50)}"] * 15, "1.50", "", "[1, 2]"
            )
            key = self.chance(0.3), self.one_of(*MIRROR_ENTITIES), record_id
            row = self.mirror_row(*key, **overrides)
            sandbox_row = row | {
                "sandbox": True,
                "properties": self.one_of("", " ") + row["properties"],
            }
            empty_properties_row = row | {"properties": "{}"}
            rows += [
                row,
                *[sandbox_row] * self.chance(0.1),
                *[empty_properties_row] * self.chance(0.03),
            ]
        parents = {f"chain{n}": f"chain{n - 1}" for n in range(40)} | {"self": "self"}
        parents |= {f"loop{n}": f"loop{(n + 1) % 3}" for n in range(5)}
        for child, parent in parents.items():
            row = self.mirror_row(False, "account", child, ParentId=f'"{parent}"')
            rows.append(row | {"is_deleted": child in ("chain2", "loop1")})
        rows.append(
            self.mirror_row(False, "account", "R1")
            | {"last_modified_date": at(days=-9)}
        )
        return list(
            {(row["sandbox"], row["entity"], row["id"]): row for row in rows}.values()
        )

    def mirror_request(self):
        if self.chance(0.3):
            date = self.one_of(*['"2024-03-01T00:00:00Z"'] * 4, self.date())
            body = f"[{self.record(self.string('R1'), LastModifiedDate=date)}]"
            return {
                "sandbox": False,
                "entity": "account",
                "http_method": "POST",
                "body": body,
            }
        method = self.one_of(*["POST"] * 20, *["DELETE"] * 5, "post", "PUT")
        if method == "DELETE":
            body = self.json_array(lambda: self.or_null(self.record_id()) or "null")
        else:
            body = self.json_array(lambda: self.record(self.or_null(self.record_id())))
        target = {"sandbox": self.chance(0.2), "entity": self.one_of(*MIRROR_ENTITIES)}
        return target | {"http_method": method, "body": body}

    def webhook_record(self):
        row_id = self.number_below(300)
        fields = {
            "heroku_id": (
                None if self.chance(0.02) else self.one_of(f"{row_id}", f'"{row_id}"')
            ),
            "shop": self.string(self.one_of(*SHOPS)),
            "Shop": '"ignored"',
            "email": self.string(self.email()),
            "sku": self.one_of(*[self.string(self.sku())] * 9, "1.50"),
            "id": str(self.random.randrange(200)),
            "shopify_id": self.or_null(str(self.number_below(260))),
            "sync_status": self.string(self.one_of(*STATUSES)),
            "last_modified_date": self.date(),
            "last_synced_date": self.date(),
            "created_at": self.date(),
            "accepts_marketing": self.one_of(*FLAGS),
            "inventory_quantity": self.one_of(
                *["-0", '"-2147483648"', "7"] * 9, "2147483648"
            ),
            **dict.fromkeys(
                ["total_spent", "price", "total_price"], self.one_of(*AMOUNTS)
            ),
            **dict.fromkeys(["note", "title"], self.any_value()),
        }
        invalid_fields = self.misfit(
            heroku_id="integer",
            last_modified_date="date",
            accepts_marketing="flag",
            price="amount",
        )
        return self.json_object(fields | invalid_fields, keep=["heroku_id", "shop"])

    def webhook(self):
        entity = self.one_of(*ENTITIES * 9, "customers")
        is_single_record = (entity == "customer") != self.chance(0.03)
        body = (
            self.webhook_record()
            if is_single_record
            else self.json_array(self.webhook_record)
        )
        return {"entity": entity, "body": body}

    def failure_report(self):
        def generate_element():
            fields = {"HerokuId__c": self.loose_id(), "Error__c": self.any_value()}
            failure_json = self.json_object(fields | self.misfit(HerokuId__c="number"))
            return self.one_of(*[failure_json] * 9, "12", "null", '{"herokuid__c":1}')

        body = self.one_of(
            *[self.json_array(generate_element)] * 3,
            '[{"HerokuId__c":3},{"HerokuId__c":3}]',
        )
        return {"entity": self.one_of(*ENTITIES * 9, "lineitems"), "body": body}

    def log(self, num_rows, request_factory):
        rows = []
        for index, received_at in enumerate(
            sorted(self.arrival() for _ in range(num_rows))
        ):
            row = {
                "seq": 7 * index - 20,
                "received_at": received_at,
            } | request_factory()
            if self.chance(0.1):
                row["body"] = self.one_of(
                    *MALFORMED_BODIES, *WRONG_SHAPE_BODIES, row["body"][:-2]
                )
            rows.append(row)
        return self.random.sample(rows, num_rows)

    def with_copies(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)

    def ack(self):
        return {
            "heroku_id": self.or_null(self.number_below(600)),
            "entity": self.one_of(*ENTITIES * 9, "Orders"),
            "delivered_modified_date": self.or_null(self.version()),
            "acked_at": self.arrival(),
        }

    def polls(self):
        poll_params = [
            ("customer", 7, None),
            ("orders", 40, None),
            ("products", -1, None),
            ("customer", None, at(hours=-1)),
            ("orders", 900, at(hours=-45)),
            ("products", 2**40, None),
        ]
        return [
            {
                "seq": n,
                "as_of": at(minutes=30 * n),
                "entity": entity,
                "datalength": size,
                "fromtime": from_time,
            }
            for n, (entity, size, from_time) in enumerate(poll_params)
        ]
