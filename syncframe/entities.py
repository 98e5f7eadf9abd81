"""Table definitions, keys and poll parameters for the sync service."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from syncframe.functions.times import in_utc

ROW_ID = "heroku_id"
# Composite key, because row IDs are not unique across buffer tables.
ROW_KEY = ("entity", ROW_ID)

# Set by webhooks to track which request inserted each buffer row and which last updated it.
# These columns are never read from a request or sent to the CRM.
PROVENANCE_COLUMNS = ("first_seq", "last_seq")

LINE_ITEMS = "lineitems"
ITEMS_TABLE = "buffer_lineitems"
# Join keys, mapping each order column to the matching line item column.
ITEM_JOIN_KEYS = {"shop": "shop", "id": "order_id"}

MIRROR_TABLE = "mirror_records"
MIRROR_KEY = ("sandbox", "entity", "id")


@dataclass(frozen=True)
class Entity:
    """A shop record type and the buffer table that stages its rows for the CRM."""

    name: str
    plural: str
    key_column: str
    sent_singly: bool = False
    sandbox: bool = False

    @property
    def key(self) -> list[str]:
        """The business key used to claim and replace rows."""
        return ["shop", self.key_column]

    @property
    def table(self) -> str:
        return buffer_table(self.plural, self.sandbox)


CUSTOMERS = Entity("customer", "customers", "email", sent_singly=True)
PRODUCTS = Entity("products", "products", "sku")
ORDERS = Entity("orders", "orders", "shopify_id")
ENTITY_NAMES = (CUSTOMERS.name, PRODUCTS.name, ORDERS.name)


def buffer_namespace(sandbox: bool = False) -> str:
    return "buffer_sandbox" if sandbox else "buffer"


def buffer_table(name: str, sandbox: bool = False) -> str:
    """Return the environment-specific table name, such as ``buffer_sandbox_orders``."""
    return f"{buffer_namespace(sandbox)}_{name}"


def get_buffer_entities(sandbox: bool = False) -> list[Entity]:
    """Return the customer, product and order entities for an environment."""
    return [
        replace(entity, sandbox=sandbox) for entity in (CUSTOMERS, PRODUCTS, ORDERS)
    ]


def get_buffer_entity(name: str, sandbox: bool = False) -> Entity:
    """Look up an entity, rejecting unknown names to keep arbitrary input out of table names."""
    for entity in get_buffer_entities(sandbox):
        if entity.name == name:
            return entity
    raise ValueError(f"unknown buffer entity {name!r}; expected one of {ENTITY_NAMES}")


@dataclass(frozen=True)
class PollRequest:
    """Parameters of a CRM poll against a buffer table.

    Attributes:
        as_of: Time of the poll. Naive datetimes are treated as UTC.
        limit: Maximum number of rows to select. For orders, line items also count towards it.
        lease_hours: Lease duration for a claimed row, measured from its last modification.
        from_time: Earliest modification time to include.
    """

    as_of: datetime
    limit: int | None = None
    lease_hours: float = 0
    from_time: datetime | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", in_utc(self.as_of))
        object.__setattr__(self, "from_time", self.from_time and in_utc(self.from_time))
        validate_limit(self.limit)
        if self.lease_hours < 0:
            raise ValueError(f"the lease cannot be negative, got {self.lease_hours!r}")


def validate_limit(limit: int | None) -> None:
    """Raise `ValueError` unless `limit` is None or a non-negative integer."""
    if limit is not None and (type(limit) is not int or limit < 0):
        raise ValueError(
            f"a limit or budget must be a non-negative integer, got {limit!r}"
        )
