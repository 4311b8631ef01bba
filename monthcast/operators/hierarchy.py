"""Forecasts that add up over a hierarchy of series.

Series forecast on their own disagree: the total is not the sum of the
segments. The reconciled forecasts add up and, among all that do, are nearest
to the ones made series by series.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.series import monthly_series

# Python workers receive this module's functions by value, so the work runs
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Levels = Mapping[str, Sequence[str]]


def hierarchy_months(facts: DataFrame, levels: Levels) -> DataFrame:
    """Gap-free monthly sales of every series of every level, from one pass.

    ``levels`` maps a level's name to the columns that tell its series apart.
    Columns that a level does without are null there. Returns
    ``series_level``, all key columns, ``ds``, ``y`` and ``n_lines``.
    """
    keys = list(dict.fromkeys(k for own in levels.values() for k in own))
    series = F.array(
        *(
            F.struct(
                F.lit(level).alias("series_level"),
                *((F.col(k) if k in own else F.lit(None).cast("string")).alias(k) for k in keys),
            )
            for level, own in levels.items()
        )
    )
    rows = facts.select(F.explode(series).alias("series"), "order_date", "sales")
    rows = rows.select("series.*", "order_date", "sales")
    return monthly_series(rows, "order_date", "sales", ["series_level", *keys])


def nearest_sums(parts: Sequence[np.ndarray], base: Sequence[np.ndarray]) -> np.ndarray:
    """Bottom values whose sums are nearest to ``base`` in least squares.

    ``parts[l][i]`` is the series of level l that bottom series i belongs to,
    ``base[l]`` that level's values; the first level is the bottom itself.
    Solves the normal equations by conjugate gradients. The summing matrix is
    never built: it has one entry for each level and bottom series, and
    multiplying by it is adding up by ``parts``.
    """
    def summed_back(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(part, values)[part] for part in parts)

    bottom = np.zeros(len(parts[0]))
    bottom += base[0][parts[0]]
    # what each level's base has beyond the sums of the bottom's
    left = sum((b - np.bincount(part, bottom, len(b)))[part] for part, b in zip(parts, base))
    direction, size = left.copy(), float(left @ left)
    enough = 1e-26 * max(size, *(float(b @ b) for b in base))
    for _ in range(len(bottom) + 10):
        if size <= enough:
            break
        spread = summed_back(direction)
        step = size / float(direction @ spread)
        bottom += step * direction
        left -= step * spread
        before, size = size, float(left @ left)
        direction = left + size / before * direction
    return bottom


def reconcile(forecasts: DataFrame, levels: Levels, value: str, period: str = "ds") -> DataFrame:
    """Add ``reconciled``: the values nearest to ``value`` that add up.

    ``forecasts`` has one row for each series and period, with
    ``series_level`` and the key columns of ``levels``; null keys are values
    like others. The level with most key columns is the bottom, and each
    other series must be the sum of bottom series. All series weigh the same.
    Each period is solved on its own, in a task that holds one number for
    each series.
    """
    bottom = max(levels, key=lambda level: len(levels[level]))
    order = [bottom, *(level for level in levels if level != bottom)]

    def solve(month: pd.DataFrame) -> pd.DataFrame:
        month = month.reset_index(drop=True)
        rows = {level: month.index[month["series_level"] == level] for level in order}
        parts, places = [], []
        for level in order:
            both = month.loc[rows[bottom].append(rows[level]), list(levels[level])].reset_index(drop=True)
            keys = list(levels[level])
            number = both.groupby(keys, dropna=False).ngroup() if keys else pd.Series(0, both.index)
            parts.append(number.to_numpy()[: len(rows[bottom])])
            places.append(number.to_numpy()[len(rows[bottom]) :])
        base = []
        for level, place in zip(order, places):
            values = np.zeros(len(place))
            values[place] = month.loc[rows[level], value]
            base.append(values)
        found = nearest_sums(parts, base)
        for level, part, place in zip(order, parts, places):
            month.loc[rows[level], "reconciled"] = np.bincount(part, found, len(place))[place]
        return month

    schema = forecasts.drop("reconciled").schema.add("reconciled", "double")
    return forecasts.drop("reconciled").groupBy(period).applyInPandas(solve, schema)
