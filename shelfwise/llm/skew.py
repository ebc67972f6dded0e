"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
COPIES = 8


def join_spread(rows: DataFrame, small: DataFrame, on: Sequence[str], spread_by: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` joined with ``small``, whose keys are unique and much fewer than the rows.

    Every row of ``small`` is repeated for each of several tasks, among which the rows of a key are
    dealt by a hash of ``spread_by``. Nothing is drawn at random, so a repeated task gives the same rows.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*spread_by), F.lit(COPIES)))
    copies = small.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    return dealt.join(copies, [*on, "_share"], how).drop("_share")
