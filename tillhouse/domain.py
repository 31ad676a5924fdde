"""Domain model: the three source entities and the accepted values for their fields."""

from collections.abc import Mapping
from dataclasses import dataclass

# Membership levels from lowest to highest.
MEMBERSHIP_LEVELS = ("Bronze", "Silver", "Gold", "Platinum")

# Sales regions.
REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "West", "Northwest")

# Order statuses and the three revenue buckets they map to. Any other status is excluded from all buckets.
ORDER_STATUSES = (
    "Delivered",
    "Shipped",
    "Processing",
    "Pending",
    "Cancelled",
    "Returned",
)
REALIZED_STATUSES = ("Delivered",)
AT_RISK_STATUSES = ("Cancelled", "Returned")
IN_PROGRESS_STATUSES = ("Pending", "Processing", "Shipped")

# Placeholder level or region for a customer missing from the customer dimension.
UNKNOWN = "Unknown"

# Ingest timestamp and source file of each row. All rows from one ingest run share `_ingested_at`.
LINEAGE_COLUMNS = ("_ingested_at", "_source_file")


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a source data feed.

    Attributes:
        name: Plural name, used for its landing folder and tables.
        key: Business key that identifies a record across versions.
        fields: Business fields in column order, mapped to their bronze data types.
    """

    name: str
    key: str
    fields: Mapping[str, str]

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key business fields."""
        return tuple(name for name in self.fields if name != self.key)

    @property
    def precedence(self) -> tuple[str, ...]:
        """Ordering columns for the versions of a key; the record that sorts highest is the latest.

        One ingest run can contain several versions of a key. Ties are broken by file name and then by
        attribute values, so the result is deterministic regardless of row order or batching.
        """
        return (*LINEAGE_COLUMNS, *self.attributes)

    @property
    def ddl(self) -> str:
        """The business fields as a DDL schema string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    fields={
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "membership_level": "string",
        "region": "string",
    },
)
ORDERS = Entity(
    name="orders",
    key="order_id",
    fields={
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "total_amount": "double",
        "status": "string",
    },
)
LINE_ITEMS = Entity(
    name="line_items",
    key="line_item_id",
    fields={
        "line_item_id": "string",
        "order_id": "string",
        "product_name": "string",
        "quantity": "int",
        "unit_price": "double",
    },
)
ENTITIES = (CUSTOMERS, ORDERS, LINE_ITEMS)
