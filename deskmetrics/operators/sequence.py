"""Previous and next event of each row within its key, in time order.

A window ``partitionBy(key).orderBy(time)`` sends a whole key to one task.
Here rows are ordered inside ``(key, hour)`` buckets, and the neighbour across
a bucket edge comes from the key's bucket summaries (first and last event of
each hour), ordered by a window whose size is the key's number of active
hours, not its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket width of the in-bucket ordering (see the as-of join for the trade-off).
BUCKET = "hour"
_B = "_seq_bucket"


def neighbours(df: DataFrame, keys: list[str], time: str, tiebreak: str, carry: list[str]) -> DataFrame:
    """``df`` plus ``prev_<c>`` and ``next_<c>`` for ``c`` in ``[time, tiebreak] + carry``.

    Rows are ordered by ``(time, tiebreak)`` within the key; these two should
    identify a row within the key. Missing neighbours are null.
    """
    fields = [time, tiebreak] + [c for c in carry if c not in (time, tiebreak)]
    rows = df.withColumn(_B, F.date_trunc(BUCKET, F.col(time)))
    in_bucket = Window.partitionBy(*keys, _B).orderBy(time, tiebreak)
    local = rows.select(
        "*",
        *[F.lag(c).over(in_bucket).alias(f"_p_{c}") for c in fields],
        *[F.lead(c).over(in_bucket).alias(f"_n_{c}") for c in fields],
        F.row_number().over(in_bucket).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, _B)).alias("_cnt"),
    )
    # The edges come from the ordered buckets, so both sides read one shuffle of the rows.
    edges = local.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_cnt"))).groupBy(*keys, _B).agg(
        F.min(F.struct(*fields)).alias("_first"), F.max(F.struct(*fields)).alias("_last")
    )
    by_day = Window.partitionBy(*keys).orderBy(_B)
    across = edges.select(
        *keys,
        _B,
        F.lag("_last").over(by_day).alias("_prev_day_last"),
        F.lead("_first").over(by_day).alias("_next_day_first"),
    )
    joined = local.join(across, [*keys, _B], "left")
    out = [F.col(c) for c in df.columns]
    for c in fields:
        out.append(
            F.when(F.col("_rn") == 1, F.col("_prev_day_last")[c]).otherwise(F.col(f"_p_{c}")).alias(f"prev_{c}")
        )
        out.append(
            F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_day_first")[c]).otherwise(F.col(f"_n_{c}")).alias(
                f"next_{c}"
            )
        )
    return joined.select(*out)


def position_in_key(df: DataFrame, keys: list[str], time: str, tiebreak: str, out: str = "rank") -> DataFrame:
    """``df`` plus the 1-based position of each row within its key, ordered by ``(time, tiebreak)``.

    Equal to ``row_number()`` over the key, but the row-level window runs per
    ``(key, hour)``; each bucket's offset is the row count of the key's earlier
    buckets, a running sum over the key's buckets.
    """
    rows = df.withColumn(_B, F.date_trunc(BUCKET, F.col(time)))
    local = rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, _B).orderBy(time, tiebreak)))
    sizes = local.groupBy(*keys, _B).agg(F.max("_rn").alias("_size"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, _B, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # A left join adds no filter to the rows' side, which keeps its shuffle the same for both sides.
    joined = local.join(offsets, [*keys, _B], "left")
    position = F.coalesce("_offset", F.lit(0)) + F.col("_rn")
    return joined.select(*[F.col(c) for c in df.columns], position.cast("int").alias(out))


def earlier_rows(df: DataFrame, keys: list[str], time: str, order: list[str], values: list[str], total=F.sum) -> DataFrame:
    """``df`` plus ``before_<v>`` for ``v`` in ``values``: ``total`` (``F.sum`` or ``F.max``) over the key's earlier rows.

    Rows are ordered by ``time`` and then ``order``; the first one gets null. As above, only rows
    of one ``(key, hour)`` are ordered together; what came before the hour is a total over the
    key's hours. Without ``keys`` all rows form one sequence.
    """
    rows = df.withColumn(_B, F.date_trunc(BUCKET, F.col(time)))
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, _B).orderBy(time, *order).rowsBetween(*before)
    hours = rows.groupBy(*keys, _B).agg(*[total(v).alias(f"_hour_{v}") for v in values])
    by_hour = Window.partitionBy(*keys).orderBy(_B).rowsBetween(*before)
    carried = hours.select(*keys, _B, *[total(f"_hour_{v}").over(by_hour).alias(f"_carried_{v}") for v in values])
    joined = rows.select("*", *[total(v).over(inside).alias(f"_inside_{v}") for v in values]).join(carried, [*keys, _B], "left")

    def combined(v: str) -> Column:
        parts = F.col(f"_carried_{v}"), F.col(f"_inside_{v}")
        return F.greatest(*parts) if total is F.max else F.coalesce(parts[0] + parts[1], *parts)

    return joined.select(*[F.col(c) for c in df.columns], *[combined(v).alias(f"before_{v}") for v in values])
