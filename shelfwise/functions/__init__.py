"""Column expressions shared by the analyses: exact sums, safe ratios, flags, correlation."""

from shelfwise.functions.exprs import (
    exact_mean,
    exact_sum,
    national_holiday,
    pct_change,
    pearson,
    safe_ratio,
)
