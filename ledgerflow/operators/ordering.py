"""Order-dependent helpers that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` (global row numbers), or a
running sum over one huge group (a bank, a hot merchant), would pull every row
into one task.  The helpers here split that work the way a parallel prefix
sum does: per-chunk partial results in parallel, a running total over the
small table of chunk results, then each chunk finished in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def rank_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based global position in ``order`` without a single-task window.

    The rows are range-partitioned and sorted by Spark, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row index
    in the low bits), and checkpointed so both uses below see the same sort.
    Each partition's row count gives its offset; one row per partition is the
    only thing gathered, and it is broadcast back with a proven size bound.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part", (F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt")).alias("_off"))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
                               + F.lit(1)).cast("bigint"))
            .drop("_part", "_off", "_mid"))


def chunked_running_sum(df: DataFrame, keys: list[str], chunk: Column, order: list[Column],
                        values: dict[str, Column], maxima: dict[str, Column] | None = None,
                        per_key: DataFrame | None = None) -> DataFrame:
    """Running sums per ``keys`` in ``order``, split by ``chunk``.

    ``values`` maps an output column to the expression summed (NULL counts as
    0).  ``maxima`` does the same for running maxima, which are NULL until there
    is a value.  ``chunk`` must be non-decreasing in ``order`` within a key (the day or
    hour of the time that leads the order), so every row of an earlier chunk
    comes before every row of a later one.  Work is then spread over
    (key, chunk) groups instead of one task per key:

    1. sum per (key, chunk), reduced map-side;
    2. running total of those sums over chunks per key (one row per chunk);
    3. running sum inside each (key, chunk), plus the carried total.

    ``per_key`` may hold further columns, one row per key, such as opening balances.  They are
    joined to the small table of chunks (NULL where there are none) and reach the rows with
    the totals, so that rows need not be gathered by key for them.

    Keys must be non-NULL.
    """
    with_chunk = df.withColumn("_chunk", chunk)
    exprs = {out: F.coalesce(v, F.lit(0)) for out, v in values.items()}
    maxima = maxima or {}
    sums = with_chunk.groupBy(*keys, "_chunk").agg(
        *[F.sum(v).alias(f"_s_{out}") for out, v in exprs.items()],
        *[F.max(v).alias(f"_s_{out}") for out, v in maxima.items()])
    carry_w = (Window.partitionBy(*keys).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = sums.select(
        *keys, "_chunk",
        *[F.coalesce(F.sum(f"_s_{out}").over(carry_w), F.lit(0)).alias(f"_c_{out}")
          for out in exprs],
        *[F.max(f"_s_{out}").over(carry_w).alias(f"_c_{out}") for out in maxima])
    if per_key is not None:
        carried = carried.join(per_key, keys, "left")
    inner_w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Rows that a join left together by key would otherwise stay so, a hot key in one task.
    spread = with_chunk.repartition(*keys, "_chunk")
    inner = spread.select("*", *[F.sum(v).over(inner_w).alias(f"_i_{out}")
                                     for out, v in exprs.items()],
                          *[F.max(v).over(inner_w).alias(f"_i_{out}") for out, v in maxima.items()])
    joined = inner.join(carried, [*keys, "_chunk"], "inner")
    for out in exprs:
        joined = joined.withColumn(out, F.col(f"_c_{out}") + F.col(f"_i_{out}"))
    for out in maxima:
        joined = joined.withColumn(out, F.greatest(f"_c_{out}", f"_i_{out}"))
    made = [*exprs, *maxima]
    return joined.drop("_chunk", *[f"_c_{o}" for o in made], *[f"_i_{o}" for o in made])
