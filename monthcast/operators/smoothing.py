"""A series' present level, smoothed so that recent months weigh more."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.history import MONTH, MOY

WEIGHTS = tuple(k / 10 for k in range(1, 11))


def smoothed_levels(
    history: DataFrame, keys: Sequence[str], value_col: str = "attendances", weights: Sequence[float] = WEIGHTS
) -> DataFrame:
    """Each series' last ``level`` relative to its seasonal means, with the ``weight`` and mean ``miss`` it comes from.

    From month to month the level moves towards the latest value by
    ``weight``. The weight is the one whose level missed the next month least
    on average; equal misses, compared to 9 places, take the smallest. A
    series of one month has no miss. All weights are tried in one pass over the
    series' months, which fit one row.
    """
    relative = F.col(value_col) / F.avg(value_col).over(Window.partitionBy(*keys, MOY))
    ordered = history.select(*keys, F.struct(MONTH, relative.alias("d")).alias("_row")).groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list("_row")), lambda row: row["d"]).alias("_d")
    )
    follow = """aggregate(slice(_d, 2, size(_d)), struct(_d[0] AS level, 0.0D AS missed),
        (s, d) -> struct(w * d + (1 - w) * s.level AS level, s.missed + abs(s.level - d) / d AS missed))"""
    tried = f"""transform(array({', '.join(f'{w}D' for w in weights)}), w -> transform(array({follow}), s ->
        struct(round(s.missed / greatest(size(_d) - 1, 1), 9) AS rounded, w AS weight, s.missed AS missed, s.level AS level))[0])"""
    return (
        ordered.withColumn("_best", F.array_min(F.expr(tried)))
        .select(*keys, "_best.level", "_best.weight", F.expr("try_divide(_best.missed, size(_d) - 1)").alias("miss"))
    )
