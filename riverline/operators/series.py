"""Row-offset windows over per-gauge series, split into bounded blocks.

Lags, rolling means, rolling sums and model input windows look back a fixed
number of *rows* per gauge. A plain ``Window.partitionBy('station_code')``
puts each gauge's whole history into one task, which fails when one gauge
holds a large share of all readings. Instead each gauge's series is cut into
blocks of whole calendar days holding about ``block_rows`` rows, and every
block also receives, as a read-only halo, the days just before it that hold
its preceding ``halo`` rows. Windows are then partitioned by
``(station_code, block)``; results of the halo copies are dropped. For any
look-back of at most ``halo`` rows the result equals the unsplit window.

Only a small per-(gauge, day) count table is computed to place the blocks. It
is written first, since it also says how many rows there are: readings are dealt
to as many tasks as keep each at about ``ROWS_PER_TASK``, so what a task sorts
does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.session import new_work_dir
from riverline.sources.store import stage

DEFAULT_BLOCK_ROWS = 50_000
# Readings that one task sorts, and the rows of a day table that every task may hold.
ROWS_PER_TASK = 250_000
MOST_DAYS = 100_000
BLOCK = "_block"
OWN = "_own"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Number of tasks for so many readings: one per core, or more where those would sort too many."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def written_days(days: DataFrame) -> tuple[DataFrame, int, int]:
    """A table of one row per gauge and day, written once, with its number of rows and the sum of its ``_n``."""
    days = stage(days.sparkSession, days, new_work_dir(days.sparkSession, "series-days"))
    count, rows = days.agg(F.count(F.lit(1)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    return days.drop("_n"), count, rows


def block_days(
    readings: DataFrame, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS,
    key: str = "station_code", mean_of: str | None = None,
) -> DataFrame:
    """Per (gauge, day): its own block and the later blocks that need it as halo.

    ``_n`` counts the day's rows, ``_start`` those before it and ``_total`` all of the gauge.
    With ``mean_of`` the table also carries ``_mean``, the gauge's mean of
    that column over all rows, computed from the same per-day aggregate so
    the readings are not scanned again for it.
    """
    if block_rows < max(halo, 1):
        raise ValueError("block_rows must be at least the halo length")
    aggs = [F.count(F.lit(1)).alias("_n")]
    if mean_of:
        aggs += [F.sum(mean_of).alias("_sum"), F.count(mean_of).alias("_cnt")]
    days = readings.groupBy(key, F.to_date("ts").alias("_day")).agg(*aggs)
    w, whole = Window.partitionBy(key).orderBy("_day"), Window.partitionBy(key)
    days = days.withColumn("_total", F.sum("_n").over(whole))
    if mean_of:
        days = days.withColumn("_mean", F.sum("_sum").over(whole) / F.sum("_cnt").over(whole))
    extra = ["_n", "_total", *(["_mean"] if mean_of else [])]
    days = (
        days.withColumn("_end", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_end") - F.col("_n"))
        .withColumn(BLOCK, F.floor(F.col("_start") / F.lit(block_rows)))
    )
    if halo <= 0:
        return days.select(key, "_day", "_start", F.array(F.col(BLOCK)).alias("_blocks"), *extra)
    ahead = F.collect_list(F.struct(F.col(BLOCK).alias("b"), F.col("_start").alias("s"))).over(
        w.rowsBetween(1, halo)
    )
    needing = F.filter(
        ahead,
        lambda x: (x["b"] != F.col(BLOCK)) & (x["s"] - F.lit(halo) < F.col("_end")),
    )
    blocks = F.array_union(
        F.array(F.col(BLOCK)), F.array_distinct(F.transform(needing, lambda x: x["b"]))
    )
    return days.select(key, "_day", "_start", blocks.alias("_blocks"), *extra)


def with_blocks(
    readings: DataFrame, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS,
    key: str = "station_code", mean_of: str | None = None,
) -> DataFrame:
    """Readings tagged with ``_block``; halo copies carry ``_own = false``.

    With ``mean_of`` each row also gets ``_mean``, its gauge's mean of that column.
    """
    days, count, rows = written_days(block_days(readings, halo, block_rows, key, mean_of))
    tasks = tasks_for(readings.sparkSession, rows)
    tagged = readings.withColumn("_day", F.to_date("ts"))
    if count > MOST_DAYS:
        tagged = tagged.repartition(tasks, key, "_day")
    tagged = tagged.join(F.broadcast(days) if count <= MOST_DAYS else days.hint("merge"), [key, "_day"])
    first = F.element_at(F.col("_blocks"), 1)
    return (
        tagged.select("*", F.explode("_blocks").alias(BLOCK))
        .withColumn(OWN, F.col(BLOCK) == first)
        .drop("_blocks")
        .repartition(tasks, key, BLOCK)
    )


def block_window(key: str = "station_code") -> Window:
    """Window over one block of one gauge, in (ts, seq) order."""
    return Window.partitionBy(key, BLOCK).orderBy("ts", "seq")


def row_number_in_series(key: str = "station_code") -> Column:
    """1-based position of a row in its gauge's whole (ts, seq) order.

    A block and its halo are days in a row, so the position is the number of rows
    before the first of these days plus the rank within the block window. Sharing that
    window, it needs neither a shuffle nor a sort of its own.
    """
    w = block_window(key)
    return F.first("_start").over(w) + F.row_number().over(w)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies and the block bookkeeping columns."""
    return df.filter(F.col(OWN)).drop(OWN, BLOCK, "_day", "_start", "_total")


def with_neighbours(readings: DataFrame, reach: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_near``: the levels of up to ``reach`` readings on either side and of the reading itself.

    Readings are numbered by a count per gauge and day, then cut into blocks
    of ``block_rows``; those near an edge are copied into the block beside it.
    """
    if block_rows < reach:
        raise ValueError("block_rows must be at least the reach")
    key, day = "station_code", F.to_date("ts").alias("_day")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = readings.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    days = days.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    days, count, rows = written_days(days)
    tasks = tasks_for(readings.sparkSession, rows)
    within = Window.partitionBy(key, "_day").orderBy("ts", "seq")
    placed = readings.withColumn("_day", F.to_date("ts")).repartition(tasks, key, "_day")
    placed = placed.join(F.broadcast(days) if count <= MOST_DAYS else days.hint("merge"), [key, "_day"])
    placed = placed.withColumn("_place", F.col("_start") + F.row_number().over(within)).drop("_day", "_start")
    block = [F.floor((F.col("_place") + shift) / block_rows) for shift in (0, -reach, reach)]
    copies = placed.withColumn(OWN, block[0]).withColumn(BLOCK, F.explode(F.array_distinct(F.array(*block))))
    copies = copies.repartition(tasks, key, BLOCK)
    around = Window.partitionBy(key, BLOCK).orderBy("_place").rowsBetween(-reach, reach)
    near = copies.withColumn("_near", F.collect_list(F.struct("level")).over(around))
    return near.filter(F.col(OWN) == F.col(BLOCK)).drop(OWN, BLOCK, "_place")


def join_by_gauge(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``table``, with one row per gauge, to ``rows``, which stay where they are however many a gauge has."""
    return rows.join(F.broadcast(table), "station_code", how)
