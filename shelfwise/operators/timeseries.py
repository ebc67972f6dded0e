"""Ordered-series operators built from Spark windows and joins.

None of these pulls an unbounded series into one task. A global series is
range-partitioned, each range is handled on its own, and only one summary row
per range crosses range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import saved

ARRIVAL_COL = "_arrival"
_LOCAL_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_arrival_order(df: DataFrame, col: str = ARRIVAL_COL) -> DataFrame:
    """Tag each row with its order of arrival from the source.

    Applied right after a read, before any shuffle, the tag follows file order,
    which breaks ties in an order key the way the source listed them.
    """
    return df.withColumn(col, F.monotonically_increasing_id())


def _ranged(df: DataFrame, order_by: Sequence[str | Column], pid: str, local: str) -> DataFrame:
    """Rows range-partitioned and sorted on ``order_by``, tagged with their partition and local row number.

    The tagged rows are saved: a second computation could cut the ranges elsewhere, and counts of
    one cut do not fit the rows of another.
    """
    tagged = (df.repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(pid, F.spark_partition_id())
              .withColumn(local, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    return saved(df.sparkSession, tagged, "ranges")


def _range_offsets(counts: DataFrame, pid: str, n: str) -> Column:
    """Rows in all earlier ranges, over a table with one row per range."""
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(before), F.lit(0))


def with_global_position(df: DataFrame, order_by: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the global order ``order_by``.

    Rows are range-partitioned, each range counts its rows, and the running
    total of those counts (one row per range, broadcast) offsets the local
    row numbers. No task ever holds more than one range. Rows tied on
    ``order_by`` may swap positions when a lost task is recomputed, so use a
    total order where single positions matter; the first position of each
    tie group is always stable.
    """
    pid, local = "_pos_pid", "_pos_local"
    ordered = _ranged(df, order_by, pid, local)
    counts = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(pid, _range_offsets(counts, pid, "_n").alias("_offset"))
    return (ordered.join(F.broadcast(offsets), pid)
            .withColumn(out, F.col("_offset") + F.col(local)).drop(pid, local, "_offset"))


def _known(pos: Column, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(pos.alias("p"), value.alias("v")))


def fill_linear_by_position(df: DataFrame, value: str, order_by: Sequence[str], stretch: Column | None = None) -> DataFrame:
    """Fill nulls of ``value`` along the global order ``order_by``.

    A null between two known values at positions i0 < i < i1 gets
    v0 + (v1 - v0) * (i - i0) / (i1 - i0), where the position counts rows,
    not days. Trailing nulls then take the last known value and leading nulls
    the first one; a series without any known value stays null. ``order_by``
    must be a total order (add an arrival tag to break ties).

    The series is worked on in ranges, which are saved first. ``stretch``, a value that is never
    null or decreasing along the order, cuts it instead: then nothing runs before the result is
    used. One row per stretch meets in one task, and each task holds whole stretches.
    """
    pid, local, pos = "_fill_pid", "_fill_local", "_fill_pos"
    v = F.col(value)
    if stretch is None:
        ordered = _ranged(df, order_by, pid, local)
    else:
        in_stretch = Window.partitionBy(pid).orderBy(*order_by)
        ordered = df.withColumn(pid, stretch).withColumn(local, F.row_number().over(in_stretch) - 1)

    # One row per range: its size and its first and last known points.
    summary = ordered.groupBy(pid).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_known(F.col(local), v)).alias("_first"),
        F.max(_known(F.col(local), v)).alias("_last"),
    )
    by_range = Window.orderBy(pid)
    summary = summary.withColumn("_offset", _range_offsets(summary, pid, "_n"))
    summary = summary.select(
        pid, "_offset",
        F.last(_known(F.col("_offset") + F.col("_last.p"), F.col("_last.v")), ignorenulls=True)
        .over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first(_known(F.col("_offset") + F.col("_first.p"), F.col("_first.v")), ignorenulls=True)
        .over(by_range.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
    )

    # With saved ranges the summary has one row per partition, a bound that does not grow with the data.
    positioned = (ordered.join(F.broadcast(summary) if stretch is None else summary, pid)
                  .withColumn(pos, F.col("_offset") + F.col(local)))
    known = _known(F.col(pos), v)
    ahead = Window.partitionBy(pid).orderBy(local).rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy(pid).orderBy(F.desc(local)).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.coalesce(F.last(known, ignorenulls=True).over(ahead), F.col("_carry_prev"))
    nxt = F.coalesce(F.last(known, ignorenulls=True).over(behind), F.col("_carry_next"))
    filled = (positioned.withColumn("_prev", prev).withColumn("_next", nxt)
              .withColumn(value, F.when(v.isNotNull(), v)
                          .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
                                F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
                                * (F.col(pos) - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p")))
                          .otherwise(F.coalesce(F.col("_prev.v"), F.col("_next.v")))))
    return filled.select(*df.columns)


def event_offsets(anchors: DataFrame, date_col: str = "date", offsets: Sequence[int] = (-3, -2, -1, 1, 2, 3),
                  anchor_col: str = "anchor_date", offset_col: str = "day_offset") -> DataFrame:
    """Expand each anchor date to (anchor_date, day_offset, date = anchor_date + offset)."""
    return (anchors.select(F.col(date_col).alias(anchor_col))
            .withColumn(offset_col, F.explode(F.array(*[F.lit(int(k)) for k in offsets])))
            .withColumn(date_col, F.date_add(F.col(anchor_col), F.col(offset_col))))


#: Neighbouring rows of a long series that one task lags.
STRETCH_ROWS = 1_000_000


def with_lags(df: DataFrame, value: str, order_by: Sequence[str], lags: Sequence[int], names: Sequence[str]) -> DataFrame:
    """``df`` with ``value`` as it stood each of ``lags`` rows earlier in the global order ``order_by``, for series of any length.

    The series is cut into stretches of equal length. Each gets the last rows of the one before as well, as many as
    the longest lag, so no task holds more than one stretch. ``order_by`` must be a total order; lags are not negative.
    """
    reach = max(lags)
    length = max(STRETCH_ROWS, reach)
    place, stretch = F.col("_place"), F.floor(F.col("_place") / length)
    rows = with_global_position(df, order_by, "_place").withColumn(
        "_stretch", F.explode(F.when(place % length >= length - reach, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))))
    w = Window.partitionBy("_stretch").orderBy("_place")
    lagged = rows.withColumns({name: F.lag(value, int(k)).over(w) for k, name in zip(lags, names)})
    return lagged.where(F.col("_stretch") == stretch).drop("_place", "_stretch")


def lagged_pairs(series: DataFrame, y: str, x: str, order_by: Sequence[str], lags: Sequence[int],
                 partition_by: Sequence[str] = (), lag_col: str = "lag_months", long_series: bool = False) -> DataFrame:
    """One row per (series row, lag k): y at position i beside x at position i - k.

    Positions count rows in order within each partition, so gaps in the order
    key are skipped over. The first k rows get a null partner. A series with one row per day or month fits
    into one task; set ``long_series`` for one without ``partition_by`` that grows with the data.
    """
    names = [f"_x_lag_{int(k)}" for k in lags]
    if long_series:
        if partition_by:
            raise ValueError("a long series has no partition_by")
        lagged = with_lags(series, x, order_by, lags, names)
    else:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        lagged = series.select("*", *[(F.col(x) if int(k) == 0 else F.lag(x, int(k)).over(w)).alias(name) for k, name in zip(lags, names)])
    pairs = F.array(*[F.struct(F.lit(int(k)).alias("lag"), F.col(name).alias("x_lag"))
                      for k, name in zip(lags, names)])
    return (lagged.select(*partition_by, F.col(y), F.explode(pairs).alias("_pair"))
            .select(*partition_by, F.col("_pair.lag").alias(lag_col), F.col(y),
                    F.col("_pair.x_lag").alias(x)))


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01, for calendar-day window ranges."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def ewma_by_group(df: DataFrame, group: str, order_col: str, value: str, alpha: float,
                  out: str = "smoothed") -> DataFrame:
    """Exponential smoothing per group: s = x on the first row, then alpha * x + (1 - alpha) * s.

    Runs as a grouped pandas map; use it on a series already reduced to one
    row per group and period, whose length the calendar bounds.
    """
    fields = [f for f in df.schema.fields] + [T.StructField(out, T.DoubleType())]
    schema = T.StructType(fields)

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, kind="stable").reset_index(drop=True)
        pdf[out] = pdf[value].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pdf

    return df.groupBy(group).applyInPandas(smooth, schema)


def fill_linear_by_key(df: DataFrame, value: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """:func:`fill_linear_by_position` for many series at once: each distinct ``keys`` is one, filled from its own rows only.

    Rows are range-partitioned over all series together, so thousands of short series share a task and a
    long one spans many. Of each range only its first and its last series reach beyond it; what these
    know is passed on in one row per range. Null keys form a series of their own.
    """
    pid, local, pos = "_fill_pid", "_fill_local", "_fill_pos"
    ordered = _ranged(df, [*keys, *order_by], pid, local)
    counts = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    placed = (ordered.join(F.broadcast(counts.select(pid, _range_offsets(counts, pid, "_n").alias("_offset"))), pid)
              .withColumn(pos, F.col("_offset") + F.col(local)).drop("_offset"))
    series, known = F.struct(*keys), _known(F.col(pos), F.col(value))

    parts = placed.groupBy(pid, *keys).agg(F.min(pos).alias("_at"), F.min(known).alias("first"), F.max(known).alias("last"))
    part = F.struct(series.alias("series"), "first", "last")
    edges = saved(df.sparkSession, parts.groupBy(pid).agg(F.min_by(part, "_at").alias("head"), F.max_by(part, "_at").alias("tail")), "range-edges")
    here, other = edges.alias("here"), edges.select(F.col(pid).alias("_other"), F.col("head").alias("_head"), F.col("tail").alias("_tail"))
    before = (F.col("_other") < F.col(pid)) & F.col("_tail.series").eqNullSafe(F.col("head.series"))
    after = (F.col("_other") > F.col(pid)) & F.col("_head.series").eqNullSafe(F.col("tail.series"))
    carried = here.join(F.broadcast(other), before | after, "left").groupBy(pid).agg(
        F.first("head.series").alias("_head"), F.first("tail.series").alias("_tail"),
        F.max(F.when(before, F.col("_tail.last"))).alias("_before"), F.min(F.when(after, F.col("_head.first"))).alias("_after"))

    rows = placed.join(F.broadcast(carried), pid)  # one row per range, like the edges
    ahead = Window.partitionBy(pid, *keys).orderBy(local).rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy(pid, *keys).orderBy(F.desc(local)).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "_prev": F.coalesce(F.last(known, ignorenulls=True).over(ahead), F.when(series.eqNullSafe(F.col("_head")), F.col("_before"))),
        "_next": F.coalesce(F.last(known, ignorenulls=True).over(behind), F.when(series.eqNullSafe(F.col("_tail")), F.col("_after")))})
    step = (F.col(pos) - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p"))
    between = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * step
    return rows.withColumn(value, F.coalesce(F.col(value), between, "_prev.v", "_next.v")).select(*df.columns)
