"""Column types found from values, against a plain search and against the types that were written."""

import datetime as dt
import random
import re

from pyspark.sql import types as T
from shelfwise.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from shelfwise.sources.untyped import find_types, with_types


def is_date(v):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", v, re.ASCII)) and dt.date.fromisoformat(v) is not None
    except ValueError:
        return False


def is_whole(v):
    return bool(re.fullmatch(r"0|-?[1-9]\d*", v, re.ASCII)) and abs(int(v)) < 2 ** 63


def is_double(v):
    plain = re.fullmatch(r"-?(0|[1-9]\d*)(\.\d*)?([eE][+-]?\d+)?", v, re.ASCII)
    return bool(plain and (is_whole(v) or not re.fullmatch(r"-?\d+", v))) or v in ("NaN", "Infinity", "-Infinity") or v == "-0"


TESTS = {"boolean": lambda v: v in ("true", "false"), "bigint": is_whole, "double": is_double, "date": is_date, "string": lambda v: True}
VALUES = ["true", "false", "True", "0", "-7", "12", "007", "9223372036854775807", "9223372036854775808", "1.5", "-0.25", "2.", "1.0E7", "3e-2",
          "NaN", "-0", "1d", "0x1F", "2017-08-15", "2016-02-29", "2017-02-29", "2017-8-1", "2017-08-15 00:00", "", " 1", "É", None]


def test_types_match_a_plain_search(spark):
    rng = random.Random(11)
    columns = [[v] * 6 for v in VALUES] + [[rng.choice(VALUES[a:a + 5]) for _ in range(6)] for a in range(len(VALUES) - 4) for _ in range(6)]
    schema = T.StructType([T.StructField(f"c.{k}", T.StringType()) for k in range(len(columns))])
    texts = spark.createDataFrame(list(zip(*columns)), schema).repartition(3)
    found = find_types(texts)
    for name, values in zip(texts.columns, columns):
        known = [v for v in values if v is not None]
        assert found[name] == (next(t for t, fits in TESTS.items() if all(map(fits, known))) if known else "string"), values
    assert with_types(texts, found).count() == 6


def test_last_row_decides(spark):
    texts = spark.range(200_000).selectExpr("if(id = 199999, '1.5', cast(id as string)) a", "if(id = 199999, 'x', '2017-01-01') b",
                                            "if(id = 199999, 'true', null) c")
    assert find_types(texts) == {"a": "double", "b": "string", "c": "boolean"}
    assert find_types(texts.where("id < 199999")) == {"a": "bigint", "b": "date", "c": "string"}
    assert find_types(texts.where("id < 199999"), dates=False)["b"] == "string"
