"""Domain constants shared by models, data quality rules and reports."""

# Allowed values for categorical columns. The "cancelled"/"canceled" mismatch is intentional:
# the shop and the marketplace use different spellings.
SHOP_STATUSES = ("completed", "cancelled", "pending")
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "unavailable",
    "approved",
    "created",
)
SPEED_TIERS = ("Fast", "Normal", "Slow", "Not Delivered")
SEGMENTS = ("One Time", "Repeat", "Loyal")

# Payment type codes mapped to their dashboard display names.
PAYMENT_NAMES = {
    "credit_card": "Credit Card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
    "not_defined": "Other",
}

# Expected ranges (inclusive) for data quality checks.
SHOP_ROW_RANGE = (1, 10_000)
SHOP_AMOUNT_RANGE = (0, 10_000)
REPORT_ROW_RANGE = (90_000, 250_000)
ORDER_VALUE_RANGE = (0, 50_000)
MEAN_ORDER_VALUE_RANGE = (50, 500)
DELIVERY_DAYS_RANGE = (0, 365)
