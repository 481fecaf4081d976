"""Schemas for the records that the library reads and writes."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps feed field type tags to Spark types. Any other tag defaults to StringType.
TYPE_TAGS: Mapping[str, DataType] = {
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "datetime": TimestampNTZType(),
    # Rejects timestamps that exceed microsecond precision, whereas "datetime" truncates them.
    "datetime(6)": TimestampNTZType(),
}

# Ticker frame fields, which are also the tick table's columns, in column order.
TICK_FIELDS: Mapping[str, str] = {
    "type": "string",
    "sequence": "long",
    "product_id": "string",
    "price": "double",
    "open_24h": "double",
    "volume_24h": "double",
    "low_24h": "double",
    "high_24h": "double",
    "volume_30d": "double",
    "best_bid": "double",
    "best_ask": "double",
    "side": "string",
    "time": "datetime",
    "trade_id": "long",
    "last_size": "double",
}
TICK_COLUMNS = tuple(TICK_FIELDS)
TICK_KEY = ("product_id", "trade_id")
# TICK_KEY reordered for joins and windows, which sort fastest with a high-cardinality column first.
MATCH_KEY = ("trade_id", "product_id")
MEASURES = tuple(name for name, tag in TICK_FIELDS.items() if tag == "double")

# Maximum length of product_id and side in the tick table, in code points.
MAX_TEXT_LENGTH = 10

# Default product subscriptions and the market's lead product.
DEFAULT_PRODUCTS = ("BCH-USD", "BTC-USD", "ETH-USD", "LTC-USD", "XRP-USD")
LEAD_PRODUCT = "BTC-USD"


def schema_of(fields: Mapping[str, str]) -> StructType:
    """Build a Spark schema from field names and type tags. All fields are nullable."""
    return StructType(
        [
            StructField(name, TYPE_TAGS.get(tag, StringType()))
            for name, tag in fields.items()
        ]
    )


TICKS_SCHEMA = schema_of(TICK_FIELDS)
STAGED_TICKS_SCHEMA = schema_of(
    {"batch_id": "long", "flushed_at": "datetime", **TICK_FIELDS}
)
FRAMES_SCHEMA = schema_of(
    {
        "frame_id": "long",
        "connection_id": "long",
        "received_at": "datetime",
        "value": "string",
    }
)
REQUESTS_SCHEMA = schema_of(
    {"connection_id": "long", "opened_at": "datetime", "request": "string"}
)
LISTED_PRODUCTS_SCHEMA = schema_of(
    {"product_id": "string", "base_currency": "string", "quote_currency": "string"}
)
