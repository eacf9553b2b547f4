"""One explicit schema per shape the pipelines move."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# Bar table: key (symbol, trading_date); stored column order.
BAR_COLUMNS = ["symbol", "trading_date", "high", "low", "open", "close", "volume"]
BAR_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("trading_date", TimestampType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
])
BAR_KEY = ["symbol", "trading_date"]
BAR_VALUES = ["high", "low", "open", "close", "volume"]

# Field order of a bar message and of a landing file line.
BAR_MESSAGE_FIELDS = ["symbol", "open", "high", "low", "close", "volume", "trading_date"]
BAR_PRICE_FIELDS = ["open", "high", "low", "close", "volume"]

# Header of every landing file; the leading spaces are part of the names.
LANDING_HEADER = "Symbol, Open, High, Low, Close, Volume, Trading date"

# Tick message field order.
TICK_FIELDS = ["symbol", "price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp", "time"]
TICK_DOUBLE_FIELDS = ["price", "cp", "rcp", "ba", "sa", "pcp"]
TICK_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("price", DoubleType()),
    StructField("volume", LongType()),
    StructField("cp", DoubleType()),
    StructField("rcp", DoubleType()),
    StructField("ba", DoubleType()),
    StructField("sa", DoubleType()),
    StructField("hl", BooleanType()),
    StructField("pcp", DoubleType()),
    StructField("time", StringType()),
])

# Rows as a message bus delivers them (the Kafka source's columns).
TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Predicted-price table, key symbol.
PREDICTION_COLUMNS = ["symbol", "high", "low", "open", "close"]
PREDICTION_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
])

# Responses of the quote service, one row per request.
DAILY_RESPONSE_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("symbol", StringType()),
    StructField("from_epoch", LongType()),
    StructField("to_epoch", LongType()),
    StructField("status", IntegerType()),
    StructField("attempts", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
])
INTRADAY_RESPONSE_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("symbol", StringType()),
    StructField("page", IntegerType()),
    StructField("size", IntegerType()),
    StructField("head_index", IntegerType()),
    StructField("status", IntegerType()),
    StructField("attempts", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
])
