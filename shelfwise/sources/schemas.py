"""Declared schemas of the five raw retail tables and of the wide table."""

from __future__ import annotations

from pyspark.sql import types as T

STORE_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.LongType()),
])

STORES = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.LongType()),
])

STORE_TRANSACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("transactions", T.LongType()),
])

OIL_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAY_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

# The five raw tables in the order every stage reports them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "store_sales": STORE_SALES,
    "stores": STORES,
    "store_transactions": STORE_TRANSACTIONS,
    "oil_prices": OIL_PRICES,
    "holiday_events": HOLIDAY_EVENTS,
}
TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Column order of the wide table: fact columns, then each joined table's own columns.
WIDE_COLUMNS: tuple[str, ...] = (
    "id", "date", "store_nbr", "family", "sales", "onpromotion",
    "city", "state", "type", "cluster",
    "transactions",
    "dcoilwtico",
    "type_right", "locale", "locale_name", "description", "transferred",
)
