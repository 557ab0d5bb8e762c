"""Declared schemas of the lake tables, as Spark DDL.

Keys are BIGINT; only a table's own id is declared non-null upstream, so every column is
nullable here and the checks in ``operators.quality`` report violations instead.
"""

CUSTOMERS = "id BIGINT, name STRING, email STRING"

PRODUCTS = "id BIGINT, name STRING, category STRING, price DECIMAL(10,2)"

ORDERS = (
    "id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, "
    "total DECIMAL(10,2), status STRING"
)

COIN_COLUMNS = [
    "id", "name", "symbol", "data_added", "last_updated", "price", "volume_24h",
    "circulating_supply", "total_supply", "max_supply", "percent_change_1h",
    "percent_change_24h", "percent_change_7d",
]

TB_COINS = (
    "id BIGINT, name STRING, symbol STRING, data_added STRING, last_updated STRING, "
    "price DOUBLE, volume_24h DOUBLE, circulating_supply DOUBLE, total_supply DOUBLE, "
    "max_supply DOUBLE, percent_change_1h DOUBLE, percent_change_24h DOUBLE, "
    "percent_change_7d DOUBLE"
)

QUOTE = (
    "STRUCT<price: DOUBLE, volume_24h: DOUBLE, percent_change_1h: DOUBLE, "
    "percent_change_24h: DOUBLE, percent_change_7d: DOUBLE>"
)

LISTING_ELEMENT = (
    "STRUCT<name: STRING, symbol: STRING, date_added: STRING, last_updated: STRING, "
    "circulating_supply: DOUBLE, total_supply: DOUBLE, max_supply: DOUBLE, "
    f"quote: MAP<STRING, {QUOTE}>>"
)

LISTING_RESPONSES = (
    "response_id BIGINT, fetched_at TIMESTAMP, "
    "status STRUCT<timestamp: STRING, error_code: INT, error_message: STRING, "
    "elapsed: INT, credit_count: INT>, "
    f"data ARRAY<{LISTING_ELEMENT}>"
)

USER = (
    "STRUCT<id: BIGINT, name: STRING, sex: STRING, address: STRING, ip: STRING, "
    "state: STRING, latitude: DOUBLE, longitude: DOUBLE>"
)

EVENT = (
    "STRUCT<timestamp: BIGINT, page: STRING, action: STRING, product_id: BIGINT, "
    "quantity: INT, estoque_id: INT, price: DOUBLE, estoque_id_number: INT>"
)

APP_EVENT = f"user {USER}, event {EVENT}"

APP_EVENTS = f"{APP_EVENT}, landed_at TIMESTAMP"

USER_FIELDS = ["id", "name", "sex", "address", "ip", "state", "latitude", "longitude"]

EVENT_FIELDS = [
    "timestamp", "page", "action", "product_id", "quantity", "estoque_id", "price",
    "estoque_id_number",
]

# Declared text lengths of the shop tables (VARCHAR limits of the operational database).
TEXT_LIMITS = {
    "customers": {"name": 100, "email": 100},
    "products": {"name": 100, "category": 50},
    "orders": {"status": 20},
}

SHOP_SCHEMAS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS}

ORDER_CHANGES = (
    "change_id BIGINT, op STRING, changed_at TIMESTAMP, order_id BIGINT, customer_id BIGINT, product_id BIGINT, "
    "quantity INT, total DECIMAL(10,2), status STRING"
)

CUSTOMER_ACCOUNTS = "account_id BIGINT, name STRING, birth_date STRING"
