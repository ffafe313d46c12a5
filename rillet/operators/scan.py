"""Running aggregates in a fixed order, without putting a hot key into one task.

A running count, sum, maximum, first value or previous value per key needs
the key's rows in order.  ``Window.partitionBy(key)`` would send all rows of a
key to one task, and a key may hold a third of all rows.  ``keyed_scan``
computes the same values as a two-level prefix scan:

1. rows are cut into ``(key, chunk)`` groups, where ``chunk`` is a contiguous
   range of the order;
2. a window inside each ``(key, chunk)`` gives the running value within the chunk;
3. one aggregate row per ``(key, chunk)`` is reduced over earlier chunks of the
   key (a small table: its rows are far fewer than the input's);
4. the chunk prefix is joined back on ``(key, chunk)``, which is not skewed.

Only hot keys are cut, those with more than ``target_rows`` rows.  Each is cut at
quantiles of its own times, to the second, and a scan without keys at quantiles of all
times, so that a stray time far from the others doesn't leave most rows in one chunk.
Results never depend on the chunking; tests check this with tiny chunks.

``deal`` sends the rows to their chunks once, for any number of scans, and drops copies of
rows there.  So a table that holds copies is shuffled once, not a second time to find them.
Every step of the scans reads these same shuffled rows.  Spark shares a shuffle only between steps that
ask for the same rows and columns, so all columns stay (``_with_all_columns``) and rows are picked after it (``pick``).
The number of tasks that rows are dealt to grows with the table, so that each task's share fits its
memory whatever the session's number of shuffle partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import parallelism

# Rows of one key that one task handles in one window partition.  A task holds them several times
# over, for the sort and for each window, and works alone on them.
DEFAULT_TARGET_ROWS = 250_000
# Rows that a task gets on average when rows are dealt.  Its sort and windows then stay in memory.
TASK_ROWS = 250_000
# Quantiles at which a scan without keys can be cut.  A table with more than this many times the
# target gets larger chunks, whose sorts spill to disk.
QUANTILES = 10_000

KINDS = ("count", "sum", "max", "min", "max_before", "first", "prev")


#: The chunk of each row, in rows that have been dealt.
CHUNK = "__chunk"


@dataclass(frozen=True)
class Chunking:
    """How the ordered rows are cut: at ``cuts`` in ``time``, into equal widths of it, by a ``table`` of hot keys, or not at all.

    The table has the cuts of every hot key.  Rows of other keys have no chunk.  With ``dealt``
    the rows have been cut before and have their chunk as column ``CHUNK``.  ``rows`` is the number
    of rows that the chunking was planned on, or 0 if unknown or dealt without chunks.
    """
    time: Column | None = None
    width: int | None = None
    cuts: tuple[int, ...] = ()
    keys: tuple[str, ...] = ()
    table: DataFrame | None = None
    chunks: int = 0
    dealt: bool = False
    rows: int = 0

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        """Add the chunk of each row as column ``name``."""
        if self.table is not None:
            same = F.lit(True)
            for i, key in enumerate(self.keys):
                same &= F.col(key).eqNullSafe(F.col(f"__hot_{i}"))
            chunk = F.when(F.col("__cuts").isNotNull(), F.when(self.time.isNull(), -1).otherwise(
                _cuts_passed(self.time, F.col("__cuts"), self.chunks)))
            return df.join(F.broadcast(self.table), same, "left").select(*df.columns, chunk.cast("bigint").alias(name))
        # Rows without a time come first in every order.
        if self.cuts:
            passed = _cuts_passed(self.time, _array(self.cuts, "bigint"), len(self.cuts))
            return df.withColumn(name, F.when(self.time.isNull(), -1).otherwise(passed))
        if self.width is None:
            return df.withColumn(name, F.lit(None).cast("bigint"))
        return df.withColumn(name, F.coalesce(F.floor(self.time / F.lit(self.width)).cast("bigint"), F.lit(-2**63)))

    def tasks(self, spark: SparkSession) -> int:
        """Tasks to deal the rows to: the session's shuffle partitions, or more if these would get too many rows each."""
        return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(self.rows / TASK_ROWS))

    def large(self, spark: SparkSession) -> bool:
        """Whether the rows need more tasks than the session's shuffle partitions."""
        return self.tasks(spark) > Chunking().tasks(spark)

    @property
    def single(self) -> bool:
        return self.width is None and self.table is None and not self.cuts and not self.dealt


def _array(numbers: Iterable[float], kind: str) -> Column:
    """A constant array of any length as one literal."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")


def _cuts_passed(time: Column, cuts: Column, most: int) -> Column:
    """How many of the rising ``cuts``, ``most`` at most, lie at or before ``time``, by binary search."""
    steps = [1 << k for k in reversed(range(most.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) <= time, step).otherwise(0))


def time_micros_of(df: DataFrame, time_col: str) -> Column:
    """Microseconds of a timestamp column, or of a bigint epoch-seconds column."""
    dtype = dict(df.dtypes)[time_col]
    col = F.col(time_col)
    if dtype.startswith("timestamp"):
        return F.unix_micros(col.cast("timestamp"))
    return F.try_multiply(col.cast("bigint"), F.lit(1_000_000))


def _seconds_of(df: DataFrame, time_col: str) -> Column:
    """Whole seconds of a timestamp column, or a bigint epoch-seconds column as it is."""
    col = F.col(time_col)
    return F.unix_seconds(col.cast("timestamp")) if dict(df.dtypes)[time_col].startswith("timestamp") else col.cast("bigint")


def _cut_hot_keys(df: DataFrame, keys: list[str], time_col: str, target_rows: int) -> Chunking:
    """Cut the keys with more than ``target_rows`` rows into chunks of at most about that many.

    There are fewer than ``rows / target_rows`` hot keys, so their cuts fit every task.
    """
    names = [f"__hot_{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)],
                     _seconds_of(df, time_col).alias("__second"))
    counted = rows.groupBy(*names).count()
    n, found = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.collect_list(
        F.when(F.col("count") > target_rows, F.struct(*counted.columns)))).first()
    if not found:
        return Chunking(rows=n)
    chunks = min(math.ceil(max(r["count"] for r in found) / target_rows), QUANTILES)
    hot = df.sparkSession.createDataFrame(found, counted.schema).select(*[F.col(n).alias(f"{n}_") for n in names])
    own = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    parts = _array((i / chunks for i in range(1, chunks)), "double")
    cuts = rows.join(F.broadcast(hot), own, "left_semi").groupBy(*names).agg(
        F.array_distinct(F.coalesce(F.percentile_approx("__second", parts, QUANTILES), F.array().cast("array<bigint>"))).alias("__cuts"))
    return Chunking(_seconds_of(df, time_col), keys=tuple(keys), chunks=chunks, rows=n,
                    table=df.sparkSession.createDataFrame(cuts.collect(), cuts.schema))


def _cut_at_quantiles(micros: Column, times: list[int] | None, chunks: int, rows: int) -> Chunking:
    """About ``chunks`` chunks of equal size, given the quantiles of ``micros`` and the number of ``rows``."""
    chunks = min(chunks, QUANTILES)
    cuts = sorted({times[i * QUANTILES // chunks - 1] for i in range(1, chunks)}) if times else []
    return Chunking(micros, cuts=tuple(cuts), rows=rows) if cuts else Chunking(rows=rows)


def _quantiles(micros: Column) -> Column:
    return F.percentile_approx(micros, _array((i / QUANTILES for i in range(1, QUANTILES)), "double"), QUANTILES)


def plan_chunking(df: DataFrame, keys: list[str], time_col: str,
                  target_rows: int | None = None, min_chunks: int = 1) -> Chunking:
    """Cut hot keys into chunks of about ``target_rows`` rows, after one aggregation over the keys.

    With no keys the scan is global, so at least ``min_chunks`` chunks are made
    for parallelism.
    """
    target_rows = max(1, DEFAULT_TARGET_ROWS if target_rows is None else target_rows)
    if keys:
        return _cut_hot_keys(df, keys, time_col, target_rows)
    micros = time_micros_of(df, time_col)
    n, times = df.agg(F.count(F.lit(1)), _quantiles(micros)).first()
    # Chunks go to tasks by hash, so small ones spread more evenly.
    return _cut_at_quantiles(micros, times, max(math.ceil(4 * n / target_rows), min_chunks), n)


def fixed_chunking(df: DataFrame, time_col: str, width_micros: int | None) -> Chunking:
    """A chunking with a caller-chosen width (``None`` for one chunk per key)."""
    if width_micros is None:
        return Chunking()
    return Chunking(time_micros_of(df, time_col), int(width_micros))


def pick(df: DataFrame, condition: Column) -> DataFrame:
    """The rows meeting ``condition``, as a generator of no or one row: Spark would move a filter before the shuffle."""
    return df.withColumn("__picked", F.explode(F.when(condition, F.array(F.lit(1))))).drop("__picked")


def _with_all_columns(df: DataFrame, part: list[str]) -> DataFrame:
    """The rows as they are, but columns that a later step doesn't need are not dropped before the shuffle."""
    rest = [c for c in df.columns if c not in part]
    return df.select(*part, F.inline(F.array(F.struct(*rest)))).select(*df.columns) if rest else df


def deal(df: DataFrame, keys: list[str], chunking: Chunking, copies: bool = True) -> tuple[DataFrame, Chunking]:
    """The rows sent to their chunks, and the chunking to pass to scans over them by the same keys.

    With ``copies``, rows that are equal in all columns count once.  The chunking may be planned on
    the rows with their copies.  Rows go to as many tasks as their number needs: they are
    small when packed, so partitions merged by their packed size would need far more memory once sorted.
    """
    df = df.drop(CHUNK)
    parts = chunking.tasks(df.sparkSession)
    if chunking.single:
        if keys and (copies or chunking.large(df.sparkSession)):
            df = df.repartition(parts, *keys)
        return df.distinct() if copies else df, Chunking()
    rows = _with_all_columns(chunking.cut(df, CHUNK).repartition(parts, *keys, CHUNK), [*keys, CHUNK])
    return rows.distinct() if copies else rows, Chunking(dealt=True, rows=chunking.rows)


def keyed_scan(df: DataFrame, keys: list[str], order: list[Column],
               specs: dict[str, tuple[str, str | None]], chunking: Chunking) -> DataFrame:
    """Add running values per key in ``order``.

    ``specs`` maps an output column to ``(kind, input column)``:

    - ``count``: rows of the key up to and including this one
    - ``sum`` / ``max`` / ``min``: running aggregate including this row
    - ``max_before``: maximum over strictly earlier rows (null for the first)
    - ``first``: the value at the key's first row
    - ``prev``: the value at the key's previous row (null for the first)

    The time column of ``chunking`` must lead ``order``.
    """
    for kind, _ in specs.values():
        if kind not in KINDS:
            raise ValueError(f"unknown scan kind {kind!r}")
    chunk = CHUNK
    base = df if chunking.single or chunking.dealt else chunking.cut(df, chunk)
    part = list(keys) + ([] if chunking.single else [chunk])
    rows = base
    if part and not chunking.dealt and chunking.large(df.sparkSession):
        rows = base.repartition(chunking.tasks(df.sparkSession), *part)
    w = Window.partitionBy(*[F.col(c) for c in part]).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    local = rows.withColumn("__rownum", F.count(F.lit(1)).over(upto))
    for name, (kind, col) in specs.items():
        if kind == "sum":
            local = local.withColumn(f"__l_{name}", F.sum(col).over(upto))
        elif kind == "max":
            local = local.withColumn(f"__l_{name}", F.max(col).over(upto))
        elif kind == "min":
            local = local.withColumn(f"__l_{name}", F.min(col).over(upto))
        elif kind == "max_before":
            local = local.withColumn(f"__l_{name}", F.max(col).over(before))
        elif kind == "first":
            local = local.withColumn(f"__l_{name}", F.first(col).over(whole))
        elif kind == "prev":
            local = local.withColumn(f"__l_{name}", F.lag(col, 1).over(w))

    if chunking.single:
        out = local
        for name, (kind, _) in specs.items():
            out = out.withColumn(name, F.col("__rownum") if kind == "count" else F.col(f"__l_{name}"))
        return out.drop("__rownum", *[f"__l_{n}" for n in specs])

    order_key = F.struct(*order)
    aggs = [F.count(F.lit(1)).alias("__c_n")]
    for name, (kind, col) in specs.items():
        if kind == "sum":
            aggs.append(F.sum(col).alias(f"__c_{name}"))
        elif kind in ("max", "max_before"):
            aggs.append(F.max(col).alias(f"__c_{name}"))
        elif kind == "min":
            aggs.append(F.min(col).alias(f"__c_{name}"))
        elif kind == "first":
            aggs.append(F.min_by(col, order_key).alias(f"__c_{name}"))
        elif kind == "prev":
            aggs.append(F.max_by(col, order_key).alias(f"__c_{name}"))
    chunks = (pick(base, F.col(chunk).isNotNull()) if keys else base).groupBy(*part).agg(*aggs)

    # With no keys the chunk table is tiny (one row per chunk), so one ordered pass is fine.
    wc = (Window.partitionBy(*[F.col(c) for c in keys]) if keys else Window).orderBy(chunk)
    prior = wc.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = [F.col(c).alias(f"__k_{i}") for i, c in enumerate(part)]
    prefix_cols.append(F.sum("__c_n").over(prior).alias("__p_n"))
    for name, (kind, _) in specs.items():
        src = f"__c_{name}"
        if kind == "sum":
            prefix_cols.append(F.sum(src).over(prior).alias(f"__p_{name}"))
        elif kind in ("max", "max_before"):
            prefix_cols.append(F.max(src).over(prior).alias(f"__p_{name}"))
        elif kind == "min":
            prefix_cols.append(F.min(src).over(prior).alias(f"__p_{name}"))
        elif kind == "first":
            prefix_cols.append(F.first(src).over(
                wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ).alias(f"__p_{name}"))
        elif kind == "prev":
            prefix_cols.append(F.lag(src, 1).over(wc).alias(f"__p_{name}"))
    prefix = chunks.select(*prefix_cols)
    if chunking.width is None:
        prefix = F.broadcast(prefix)

    cond = [local[c].eqNullSafe(prefix[f"__k_{i}"]) for i, c in enumerate(part)]
    joined = local.join(prefix, on=cond, how="left")
    out = joined
    for name, (kind, _) in specs.items():
        loc, pre = F.col(f"__l_{name}"), F.col(f"__p_{name}")
        if kind == "count":
            value = F.col("__rownum") + F.coalesce(F.col("__p_n"), F.lit(0))
        elif kind == "sum":
            value = F.when(pre.isNull(), loc).when(loc.isNull(), pre).otherwise(loc + pre)
        elif kind in ("max", "max_before"):
            value = F.greatest(loc, pre)
        elif kind == "min":
            value = F.least(loc, pre)
        elif kind == "first":
            value = F.when(F.col(chunk).isNull(), loc).otherwise(pre)
        else:
            value = F.when(F.col("__rownum") == 1, pre).otherwise(loc)
        out = out.withColumn(name, value)
    drop = ([] if chunking.dealt else [chunk]) + ["__rownum", "__p_n"] + [f"__k_{i}" for i in range(len(part))]
    drop += [f"__l_{n}" for n in specs] + [f"__p_{n}" for n in specs]
    return out.drop(*drop)


def running(df: DataFrame, keys: list[str], order: list[Column], time_col: str,
            specs: dict[str, tuple[str, str | None]],
            target_rows: int | None = None,
            chunking: Chunking | None = None) -> DataFrame:
    """``keyed_scan`` with the chunks planned from the data (or given)."""
    if chunking is None:
        parallel = parallelism(df.sparkSession)
        chunking = plan_chunking(df, keys, time_col, target_rows,
                                 min_chunks=1 if keys else 4 * parallel)
        if not chunking.single:
            rows, chunking = deal(df, keys, chunking, copies=False)
            return keyed_scan(rows, keys, order, specs, chunking).drop(CHUNK)
    return keyed_scan(df, keys, order, specs, chunking)
