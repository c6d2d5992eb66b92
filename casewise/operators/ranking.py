"""Exact ranks and order statistics without gathering a column in one task.

``exact_order_statistics`` finds the k-th smallest values of an integer column
by repeated histogram passes: each pass counts the rows of the current value
range in at most ``buckets`` equal-width bins (a partial aggregation, so only
the bin counts are shuffled), keeps the bin that holds rank k and narrows the
range to it.  Integer values make the range collapse to one value after a few
passes, so the answer is exact.

``global_row_index`` numbers rows 1..n in a sort order.  Rows are range
partitioned on the sort key and written to the shared checkpoint folder, so
partition contents are fixed; per-partition counts (one row per partition)
give each partition its offset, and each partition numbers its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.settings import ensure_checkpoint_dir

BUCKETS = 65_536


def _stats(values: DataFrame, col: str) -> tuple[int, int | None, int | None]:
    row = values.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return int(row["n"]), row["lo"], row["hi"]


def exact_order_statistics(
    df: DataFrame,
    col: str,
    ranks: Sequence[int],
    *,
    buckets: int = BUCKETS,
    stats: tuple[int, int | None, int | None] | None = None,
) -> dict[int, int]:
    """The values at 1-based ``ranks`` of the non-null integer column ``col``."""
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull())
    n, lo, hi = stats if stats is not None else _stats(values, "v")
    if n == 0:
        return {}
    for r in ranks:
        if not 1 <= r <= n:
            raise ValueError(f"rank {r} outside 1..{n}")
    # Per wanted rank: the value range still holding it and its rank inside that range.
    searches = {r: (int(lo), int(hi), r) for r in set(ranks)}
    while any(a < b for a, b, _ in searches.values()):
        ranges = {(a, b) for a, b, _ in searches.values() if a < b}
        for a, b in ranges:
            width = -(-(b - a + 1) // buckets)
            counts = dict(
                values.where(F.col("v").between(a, b))
                .groupBy(F.expr(f"(v - {a}) div {width}").alias("bin"))
                .count()
                .collect()
            )
            for r, (ra, rb, k) in list(searches.items()):
                if (ra, rb) != (a, b):
                    continue
                below = 0
                for bin_no in sorted(counts):
                    if below + counts[bin_no] >= k:
                        new_lo = a + bin_no * width
                        searches[r] = (new_lo, min(b, new_lo + width - 1), k - below)
                        break
                    below += counts[bin_no]
    return {r: a for r, (a, _, _) in searches.items()}


def exact_median(df: DataFrame, col: str) -> tuple[int, float | None]:
    """Count of non-null values and their exact median (mean of the two middle values)."""
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull())
    n, lo, hi = _stats(values, "v")
    if n == 0:
        return 0, None
    lower, upper = (n + 1) // 2, n // 2 + 1
    found = exact_order_statistics(values, "v", [lower, upper], stats=(n, lo, hi))
    return n, (found[lower] + found[upper]) / 2.0


def global_row_index(
    df: DataFrame, order: Sequence[Column], name: str = "row_index", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row in ``order``.

    ``order`` should be a total order (end it with a unique key) so the index
    is reproducible.  The work is spread over ``partitions`` range partitions;
    no task holds more than one of them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(partitions, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    counts = sorted(ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    offset_map = F.create_map(*[x for p, o in offsets for x in (F.lit(p), F.lit(o))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    base = F.element_at(offset_map, F.col("_part")) if offset_map is not None else F.lit(0)
    return ranged.withColumn(name, (base + local).cast("long")).drop("_part")
