"""Explicit schemas for the raw tables and logs. Schemas are never inferred from the data."""

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition; ``width`` is the maximum character length of a string column."""

    name: str
    sql_type: str = "string"
    width: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table schema. The first ``key_length`` columns form the primary key (not enforced)."""

    fields: tuple[Field, ...]
    key_length: int = 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_length]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


def _build_schema(*fields: Field, key_length: int = 1) -> TableSchema:
    return TableSchema(fields, key_length)


TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(10,2)"
MAX_SUMMARY_LENGTH = 500

SHOP_TABLES = {
    "raw_orders": _build_schema(
        Field("order_id", "bigint"),
        Field("customer_id"),
        Field("order_date", TIMESTAMP_TYPE),
        Field("status"),
        Field("amount", "decimal(18,4)"),
    ),
    "raw_customers": _build_schema(
        Field("customer_id"),
        Field("first_name"),
        Field("last_name"),
        Field("email"),
        Field("created_at", TIMESTAMP_TYPE),
    ),
}

MARKET_TABLES = {
    "raw_market_orders": _build_schema(
        Field("order_id", width=50),
        Field("customer_id", width=50),
        Field("order_status", width=20),
        Field("order_purchase_timestamp", TIMESTAMP_TYPE),
        Field("order_approved_at", TIMESTAMP_TYPE),
        Field("order_delivered_carrier_date", TIMESTAMP_TYPE),
        Field("order_delivered_customer_date", TIMESTAMP_TYPE),
        Field("order_estimated_delivery_date", TIMESTAMP_TYPE),
    ),
    "raw_market_customers": _build_schema(
        Field("customer_id", width=50),
        Field("customer_unique_id", width=50),
        Field("customer_zip_code_prefix", width=10),
        Field("customer_city", width=100),
        Field("customer_state", width=5),
    ),
    "raw_market_order_items": _build_schema(
        Field("order_id", width=50),
        Field("order_item_id", "int"),
        Field("product_id", width=50),
        Field("seller_id", width=50),
        Field("shipping_limit_date", TIMESTAMP_TYPE),
        Field("price", MONEY_TYPE),
        Field("freight_value", MONEY_TYPE),
        key_length=2,
    ),
    "raw_market_order_payments": _build_schema(
        Field("order_id", width=50),
        Field("payment_sequential", "int"),
        Field("payment_type", width=20),
        Field("payment_installments", "int"),
        Field("payment_value", MONEY_TYPE),
        key_length=2,
    ),
    "raw_market_products": _build_schema(
        Field("product_id", width=50),
        Field("product_category_name", width=100),
        Field("product_name_length", "int"),
        Field("product_description_length", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", "int"),
        Field("product_length_cm", "int"),
        Field("product_height_cm", "int"),
        Field("product_width_cm", "int"),
    ),
    "raw_market_sellers": _build_schema(
        Field("seller_id", width=50),
        Field("seller_zip_code_prefix", width=10),
        Field("seller_city", width=100),
        Field("seller_state", width=5),
    ),
    "raw_market_category_translation": _build_schema(
        Field("product_category_name", width=100),
        Field("product_category_name_english", width=100),
    ),
}

RAW_TABLES = SHOP_TABLES | MARKET_TABLES

LANDING_LINES = "landing_lines"
RUN_LOG = "run_log"
ACTIVITY_LOG = "agent_activity_log"
THRESHOLDS = "table_thresholds"

# Maps each outlet (second shop) table to the shop table whose schema it shares.
OUTLET_TABLES = {"outlet_orders": "raw_orders", "outlet_customers": "raw_customers"}

TABLES = RAW_TABLES | {
    **{name: SHOP_TABLES[shop_table] for name, shop_table in OUTLET_TABLES.items()},
    LANDING_LINES: _build_schema(
        Field("feed"),
        Field("file_name"),
        Field("line_no", "bigint"),
        Field("line_text"),
        key_length=3,
    ),
    RUN_LOG: _build_schema(
        Field("run_id"),
        Field("pipeline_name"),
        Field("run_date", TIMESTAMP_TYPE),
        Field("status"),
        Field("duration_seconds", "int"),
        Field("rows_processed", "bigint"),
        Field("rows_per_second", "decimal(14,2)"),
    ),
    ACTIVITY_LOG: _build_schema(
        Field("log_id", width=50),
        Field("agent_name"),
        Field("run_time", TIMESTAMP_TYPE),
        Field("status"),
        Field("summary", width=MAX_SUMMARY_LENGTH),
        Field("slack_channel"),
    ),
    THRESHOLDS: _build_schema(
        Field("table_name"),
        Field("grain_column"),
        Field("min_rows", "bigint"),
        Field("max_rows", "bigint"),
        Field("time_column"),
        Field("max_freshness_hours", "int"),
        Field("is_active", "boolean"),
    ),
}
