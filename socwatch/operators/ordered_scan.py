"""Running aggregates over each device's ordered series, split into chunks.

Per-device analytics (runs, debounced modes, sessions, gaps) are running
sums and "last non-null value so far" over a device's samples in
(ts, line_id) order.  A plain ``Window.partitionBy("device_id")`` puts a
device's whole history in one task, and the fleet has hot ids (the
factory-default id alone carries a tenth of all lines; any one id may
carry a third).  Instead the rows are cut, in order, into chunks of about
equal size, and every scan runs in two levels:

1. inside a chunk, a window over ``(keys..., chunk)`` ordered by the sort
   columns (one exchange, spread over many tasks even for a hot device);
2. across chunks, a small per-chunk summary (a total, or the chunk's last
   non-null value) is scanned over ``keys`` ordered by chunk and joined
   back as a carry.

Both aggregates are associative, so the result equals the single-window
answer exactly.  The summary table has one row per chunk, so it stays
small (rows / rows_per_chunk); AQE broadcasts it when its measured size is
under the broadcast threshold and shuffle-joins it otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socwatch.runtime import materialize

DEFAULT_ROWS_PER_CHUNK = 1_000_000
CHUNK = "_chunk"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH), ts)


def assign_chunks(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Adds ``_chunk``: the number of the row's range when all rows are cut, in
    order of keys and then ``order``, into ranges of about equal row counts.

    There are as many ranges as shuffle partitions, or more if a range would
    then exceed about ``rows_per_chunk`` rows.  Neither a hot key nor a wrong
    clock, nor many rows with one timestamp, makes a range larger.  Let one
    :func:`ordered_scan` read the result; materialize it for more readers.
    """
    # Counted, sampled for the ranges and then shuffled, so compute it once.
    df = materialize(df)
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_chunk))
    return df.repartitionByRange(ranges, *keys, *order).withColumn(CHUNK, F.spark_partition_id().cast("long"))


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    kind ``sum``: running sum of ``expr`` (nulls count as 0).
    kind ``last``: latest non-null ``expr`` in scan order.
    ``include_current`` False makes either one look at earlier rows only.
    """

    name: str
    expr: Column
    kind: str
    include_current: bool = True


def running_sum(name: str, expr: Column, include_current: bool = True) -> Scan:
    return Scan(name, F.coalesce(expr, F.lit(0)), "sum", include_current)


def last_value(name: str, expr: Column, include_current: bool = True) -> Scan:
    return Scan(name, expr, "last", include_current)


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    scans: list[Scan],
    descending: bool = False,
) -> DataFrame:
    """Adds one column per scan, computed over each key's series in ``order``
    (or reverse order when ``descending``), across chunks.

    ``df`` must carry ``_chunk`` (see :func:`assign_chunks`) assigned
    consistently with ``order``.  One sort per pass: the window inside each
    chunk also marks the chunk's last row, whose running values are the
    chunk's summary, so no separate aggregation reads the rows again.  The
    windowed rows are materialized once because the summary and the final
    join both read them.
    """
    part = [*keys, CHUNK]
    sort_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w_all = Window.partitionBy(*part).orderBy(*sort_cols)
    w_incl = w_all.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w_all.rowsBetween(Window.unboundedPreceding, -1)

    local = df
    for s in scans:
        w = w_incl if s.include_current else w_excl
        if s.kind == "sum":
            local = local.withColumn(f"_l_{s.name}", F.sum(s.expr).over(w))
        else:
            local = local.withColumn(f"_l_{s.name}", F.last(s.expr, ignorenulls=True).over(w))
    local = local.withColumn("_is_last", F.lead(F.lit(1)).over(w_all).isNull())
    local = materialize(local)

    # Per-chunk summary: the running values at each chunk's last row, with
    # the last row itself included.
    totals = []
    for s in scans:
        lc = F.col(f"_l_{s.name}")
        if s.kind == "sum":
            v = lc if s.include_current else F.coalesce(lc, F.lit(0)) + s.expr
        else:
            v = lc if s.include_current else F.coalesce(s.expr, lc)
        totals.append(v.alias(f"_t_{s.name}"))
    summary = local.filter(F.col("_is_last")).select(*part, *totals)
    w_chunks = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc() if descending else F.col(CHUNK).asc())
    w_before = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in scans:
        if s.kind == "sum":
            carry_cols.append(F.coalesce(F.sum(f"_t_{s.name}").over(w_before), F.lit(0)).alias(f"_c_{s.name}"))
        else:
            carry_cols.append(F.last(f"_t_{s.name}", ignorenulls=True).over(w_before).alias(f"_c_{s.name}"))
    carry = summary.select(*part, *carry_cols)

    out = local.drop("_is_last").join(carry, part, "left")
    for s in scans:
        lc, cc = F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind == "sum":
            out = out.withColumn(s.name, F.coalesce(cc, F.lit(0)) + F.coalesce(lc, F.lit(0)))
        else:
            out = out.withColumn(s.name, F.coalesce(lc, cc))
        out = out.drop(f"_l_{s.name}", f"_c_{s.name}")
    return out
