"""Order-dependent work over long keyed histories, without sending one key's
whole history to one task.

A user's history can hold a large share of all rows, so a window partitioned
by the user alone would sort it in a single task.  Both operators here split
each key's history into blocks, numbering by row count and session marking by
time, and only a small table with one row per non-empty block is ordered per
key to carry counts and session starts across block edges.  The result equals
the plain per-key window exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlens.session import run_folder, shuffle_partitions
from motionlens.sources.tables import stored

# Default block length of session marking: one hour of sample time.
BLOCK_MS = 3_600_000

# Default number of rows that a block of numbered rows stays below.
BLOCK_ROWS = 10_000_000

# Bits of a row's place that hold its position within its partition, as monotonically_increasing_id() lays them out.
_POSITION_BITS = 33

_NULL_FILL = {T.StringType: "", T.LongType: 0, T.IntegerType: 0, T.DoubleType: 0.0}


def _surrogate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replaces nullable keys by (value-or-default, is-null) pairs so that a
    NULL key forms its own group and plain equality joins stay possible."""
    cols, out = {}, []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if not field.nullable:
            out.append(k)
            continue
        fill = _NULL_FILL.get(type(field.dataType))
        if fill is None:
            raise TypeError(f"unsupported key type for {k}: {field.dataType}")
        cols[f"_k{i}"] = F.coalesce(F.col(k), F.lit(fill))
        cols[f"_n{i}"] = F.col(k).isNull()
        out += [f"_k{i}", f"_n{i}"]
    return (df.withColumns(cols) if cols else df), out


def placed_rows(df: DataFrame, order: Sequence[str | Column], out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` written in ``order`` and read back, with ``out``, a number that
    rises with the order, and ``<out>_block``, the partition a row was sorted in.

    Spark cuts the partitions at ranks it samples, so they are of like size
    whatever the keys and times are.  They are aimed at half of ``block_rows``,
    which leaves room for the sample's error; only rows that are equal in all of
    ``order`` are never parted.
    """
    blocks = max(shuffle_partitions(df.sparkSession), -(-2 * df.count() // block_rows))
    ranged = df.repartitionByRange(blocks, *order).sortWithinPartitions(*order).withColumn(out, F.monotonically_increasing_id())
    return stored(ranged, f"{run_folder(df.sparkSession, 'placed_rows')}/rows").withColumn(f"{out}_block", F.shiftright(out, _POSITION_BITS))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str = "seq",
    block_rows: int = BLOCK_ROWS,
    counted: Column | None = None,
) -> DataFrame:
    """Adds ``out``, the 1-based position of each row within its key in
    ``order``: the value ``row_number()`` over ``partitionBy(keys)`` would
    give.  With ``counted``, only rows for which it holds are counted: the
    others get the number of counted rows before them.

    No task sorts more than about ``block_rows`` rows, however many of them one
    key or one hour holds."""
    base, gk = _surrogate_keys(df, keys)
    placed = placed_rows(base, [*gk, *order], "_at", block_rows)
    bk = [*gk, "_at_block"]
    if counted is None:  # rows of a key lie side by side in their block
        one, first, position = F.lit(1), F.min("_at"), F.col("_at") + 1
    else:
        one, first = F.when(counted, 1), F.lit(0)
        position = F.count(one).over(Window.partitionBy(*bk).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0))
    blocks = placed.groupBy(*bk).agg(F.count(one).alias("_cnt"), first.alias("_first"))
    before = Window.partitionBy(*gk).orderBy("_at_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*bk, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first")).alias("_off"))
    numbered = placed.withColumn("_rn", position).join(offsets, bk)
    drop = [c for c in set(gk) - set(keys)] + ["_at", "_at_block", "_rn", "_off"]
    return numbered.withColumn(out, (F.col("_off") + F.col("_rn")).cast("long")).drop(*drop)


def mark_sessions(
    df: DataFrame,
    keys: Sequence[str],
    breaks: Callable[[dict[str, Column], dict[str, Column]], Column],
    carry: Sequence[str] = (),
    ts: str = "timestamp",
    out: str = "session_start",
    block_ms: int = BLOCK_MS,
    end: str | None = None,
) -> DataFrame:
    """Adds ``out``, the timestamp of the first row of each row's session,
    and, when ``end`` names a column, the timestamp of its last row.

    Rows of a key are taken in (ts, *carry) order; a session starts at the
    key's first row and wherever ``breaks(prev, cur)`` is true, where both
    arguments map ``ts`` and each carry column to the previous and current
    row's values.  Start and end come out of the same pass, so a caller
    needs no aggregate over sessions joined back to their rows (a join that
    would send one long session to one task).
    """
    cols = [ts, *carry]
    base, gk = _surrogate_keys(df, keys)
    base = base.withColumn("_blk", F.floor(F.col(ts) / F.lit(block_ms)))
    bk = [*gk, "_blk"]
    w = Window.partitionBy(*bk).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    prev = {c: F.lag(c).over(w) for c in cols}
    cur = {c: F.col(c) for c in cols}
    local = base.withColumns({"_rn": F.row_number().over(w), "_brk": breaks(prev, cur), "_prev_ts": F.lag(ts).over(w)})
    inner_brk = (F.col("_rn") > 1) & F.col("_brk")
    inner_start = F.when(inner_brk, F.col(ts))
    local = local.withColumn("_inner", F.max(inner_start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if end:
        # Breaks cut a block into pieces; a piece that is followed by a break
        # in the same block ends at its own latest timestamp.  Running and
        # whole-partition frames keep this linear in the block's rows.
        local = local.withColumn("_piece", F.count(inner_start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        local = local.withColumn("_piece_end", F.max(ts).over(Window.partitionBy(*bk, "_piece")))

    row = F.struct(*[F.col(c) for c in cols])
    blocks = local.groupBy(*bk).agg(
        F.min(row).alias("_first"),
        F.max(row).alias("_last"),
        F.max(inner_start).alias("_inner_last"),
        F.min(F.when(inner_brk, F.col("_prev_ts"))).alias("_first_inner_prev"),
        F.count(inner_start).alias("_n_breaks"),
    )
    wb = Window.partitionBy(*gk).orderBy("_blk")
    prev_last = F.lag("_last").over(wb)
    first_breaks = prev_last.isNull() | F.coalesce(
        breaks({c: prev_last[c] for c in cols}, {c: F.col("_first")[c] for c in cols}), F.lit(False)
    )
    blocks = blocks.withColumns({"_fbrk": first_breaks, "_prev_last_ts": prev_last[ts]})
    end_start = F.coalesce(F.col("_inner_last"), F.when(F.col("_fbrk"), F.col("_first")[ts]))
    blocks = blocks.withColumn("_end", end_start)
    # Where the session running into a block closes: before the block's first
    # row when that row breaks, else before the block's first inner break.
    head_close = F.when(F.col("_fbrk"), F.col("_prev_last_ts")).otherwise(F.col("_first_inner_prev"))
    blocks = blocks.withColumn("_head_close", head_close)
    block_cols = [
        F.when(F.col("_fbrk"), F.col("_first")[ts])
        .otherwise(F.last("_end", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_head"),
    ]
    if end:
        # The last piece of a block runs on to the next close in a later
        # block, found walking the blocks newest first, or to the key's end.
        later = Window.partitionBy(*gk).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
        key_last = F.max(F.col("_last")[ts]).over(Window.partitionBy(*gk))
        block_cols.append(F.coalesce(F.last("_head_close", ignorenulls=True).over(later), key_last).alias("_tail"))
        block_cols.append(F.col("_n_breaks"))
    blocks = blocks.select(*bk, *block_cols)
    joined = local.join(blocks, bk)
    drop = [c for c in set(gk) - set(keys)] + ["_blk", "_rn", "_brk", "_prev_ts", "_inner", "_head"]
    marked = joined.withColumn(out, F.coalesce(F.col("_inner"), F.col("_head")))
    if end:
        last_piece = F.col("_piece") == F.col("_n_breaks")
        marked = marked.withColumn(end, F.when(last_piece, F.col("_tail")).otherwise(F.col("_piece_end")))
        drop += ["_piece", "_piece_end", "_tail", "_n_breaks"]
    return marked.drop(*drop)
