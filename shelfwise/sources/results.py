"""Result datasets as JSON Lines: one folder per result, nulls and non-ASCII text kept."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of the fixed-shape business results.
RESULT_SCHEMAS: dict[str, str] = {
    "sales_by_family": "family STRING, total_sales DOUBLE",
    "top_stores": "store_nbr BIGINT, total_sales DOUBLE",
    "bottom_stores": "store_nbr BIGINT, total_sales DOUBLE",
    "avg_sales_by_city": "city STRING, avg_sales DOUBLE",
    "avg_sales_by_state": "state STRING, avg_sales DOUBLE",
    "sales_by_year": "year INT, total_sales DOUBLE",
    "sales_by_month": "year INT, month INT, total_sales DOUBLE",
    "holiday_vs_normal": "is_national_holiday BOOLEAN, avg_sales DOUBLE",
    "holiday_window_by_family": "family STRING, day_offset INT, avg_sales DOUBLE",
    "holiday_sensitivity": "family STRING, holiday_avg DOUBLE, normal_avg DOUBLE, pct_change DOUBLE",
    "promotion_uplift": "family STRING, promo_avg DOUBLE, no_promo_avg DOUBLE, pct_change DOUBLE",
    "oil_sales_corr": "correlation DOUBLE",
    "oil_sales_monthly": "year INT, month INT, total_sales DOUBLE, avg_oil_price DOUBLE",
    "oil_lag_corr": "lag_months INT, correlation DOUBLE",
    "oil_corr_by_city": "city STRING, correlation DOUBLE",
    "store_ticket": "store_nbr BIGINT, total_sales DOUBLE, total_transactions BIGINT, avg_ticket DOUBLE",
    "top_ticket_stores": "store_nbr BIGINT, total_sales DOUBLE, total_transactions BIGINT, avg_ticket DOUBLE",
    "bottom_ticket_stores": "store_nbr BIGINT, total_sales DOUBLE, total_transactions BIGINT, avg_ticket DOUBLE",
}

SCHEMA_REGISTRY = "_schemas"


def write_json_result(df: DataFrame, folder: str, name: str) -> str:
    """Save one result as JSON Lines under ``folder/name``, replacing earlier output."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_schema_registry(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> None:
    """Save each result's schema, so results whose columns come from the data can be read back typed."""
    rows = [(name, schema.json()) for name, schema in schemas.items()]
    (spark.createDataFrame(rows, "result_name STRING, schema_json STRING")
     .coalesce(1).write.mode("overwrite").json(f"{folder.rstrip('/')}/{SCHEMA_REGISTRY}"))


def read_schema_registry(spark: SparkSession, folder: str) -> dict[str, T.StructType]:
    rows = (spark.read.schema("result_name STRING, schema_json STRING")
            .json(f"{folder.rstrip('/')}/{SCHEMA_REGISTRY}").collect())
    return {r.result_name: T.StructType.fromJson(json.loads(r.schema_json)) for r in rows}


def read_json_result(spark: SparkSession, folder: str, name: str, schema: str | T.StructType) -> DataFrame:
    """Read one saved result with its declared schema; a value that does not parse fails the read."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .json(f"{folder.rstrip('/')}/{name}"))
