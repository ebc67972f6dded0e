"""DuckDB spellings of the shared measures, used by the statements kept beside each query."""


def sum_sql(col: str) -> str:
    """Exact sum, 0 when every value is null, as a double."""
    return f"CAST(COALESCE(SUM(CAST({col} AS DECIMAL(38,6))), 0) AS DOUBLE)"


def total_sql(col: str) -> str:
    """Exact decimal sum, null when every value is null."""
    return f"SUM(CAST({col} AS DECIMAL(38,6)))"


def mean_sql(col: str) -> str:
    """Mean skipping nulls, null when there are none."""
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,6))) AS DOUBLE) / NULLIF(COUNT({col}), 0)"


def pearson_sql(y: str, x: str) -> str:
    """Pearson correlation, null with fewer than two pairs or a constant side."""
    return (f"regr_sxy(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST({y} AS DOUBLE), "
            f"CAST({x} AS DOUBLE)) * regr_syy(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE))), 0)")


def pct_sql(new: str, base: str) -> str:
    return f"({new} - {base}) / NULLIF({base}, 0) * 100.0"


NATIONAL_FLAG_SQL = ("coalesce(locale = 'National' AND type_right <> 'Work Day' AND transferred <> true, false)")
