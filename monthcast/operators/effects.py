"""How much each level of several factors changes a count, by least squares over sums."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _columns(levels: pd.Series, centred: bool) -> tuple[np.ndarray, np.ndarray, list]:
    """A factor's columns, the matrix that turns their weights into one value per level, and the levels.

    With ``centred`` the values average 0; otherwise rows without a level have none.
    """
    present = sorted(levels.dropna().unique())
    marks = np.stack([levels == level for level in present], axis=1).astype(float) if present else np.zeros((len(levels), 0))
    values = np.eye(len(present))
    if centred:
        values = np.vstack([values[:-1, :-1], -np.ones(len(present) - 1)])
    return marks @ values, values, present


def factor_effects(
    days: DataFrame, keys: Sequence[str], value_col: str, base: str, centred: Sequence[str], others: Sequence[str] = ()
) -> DataFrame:
    """Explains a daily value as a sum of one value per level of each factor: ``keys..., factor, level, effect, relative``.

    Every level of ``base`` (the year, say) has a value of its own. The values of
    each factor in ``centred`` average 0. Those in ``others`` only apply to days
    where the column is not null. Only the effects of ``centred`` and
    ``others`` are returned; ``relative`` divides them by the mean value. Both
    are null for a key whose days don't determine all values.

    Days that are equal in all factors are added up before anything is gathered, so a key's
    equations stay small however many days or events there are.
    """
    factors = [base, *centred, *others]
    summed = days.groupBy(*keys, *factors).agg(F.count(F.lit(1)).cast("double").alias("_n"), F.sum(value_col).cast("double").alias("_sum"))
    schema = days.select(*keys).schema.add("factor", "string").add("level", "string").add("effect", "double").add("relative", "double")

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        parts = [_columns(cells[f], f in centred) for f in factors]
        design, n = np.hstack([marks for marks, _, _ in parts]), cells["_n"].to_numpy()
        root = np.sqrt(n)[:, None]
        weights, _, rank, _ = np.linalg.lstsq(design * root, cells["_sum"].to_numpy() / root[:, 0], rcond=None)
        unique, mean = rank == design.shape[1], cells["_sum"].sum() / n.sum()
        rows, at = [], 0
        for factor, (marks, values, levels) in zip(factors, parts, strict=True):
            effects = values @ weights[at : at + marks.shape[1]]
            at += marks.shape[1]
            if factor != base:
                for level, effect in zip(levels, effects.tolist(), strict=True):
                    name = str(int(level)) if isinstance(level, (int, float, np.number)) else str(level)
                    known = (effect, effect / mean) if unique and mean else (None, None)
                    rows.append((*(cells[k].iloc[0] for k in keys), factor, name, *known))
        return pd.DataFrame(rows, columns=schema.names)

    return summed.groupBy(*keys).applyInPandas(solve, schema)
