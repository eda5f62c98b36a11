"""Least squares with two-way fixed effects for group and day.

The group effects are eliminated exactly (Frisch-Waugh-Lovell), which leaves one equation per
day. Executors aggregate the terms of those equations, so the size of the final system depends
only on the number of days, not on the number of rows or groups.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from brickyield.sources.scratch import materialize


def fit_day_effects(
    df: DataFrame, group_col: str, day_col: str, value_col: str
) -> DataFrame:
    """Fit `value = group effect + day effect` and return `day_col`, `n_rows` and `effect`.

    Effects are relative to the earliest day, and null for days that are not connected to it,
    directly or transitively, through shared groups.
    """
    group_day_stats = materialize(
        df.groupBy(group_col, day_col).agg(
            count("*").alias("n"), F.sum(value_col).alias("total")
        )
    )
    day_counts = (
        group_day_stats.groupBy(day_col)
        .agg(F.sum("n").alias("n_rows"))
        .toArrow()
        .sort_by(day_col)
    )
    dates = day_counts[day_col].to_pylist()
    series = group_day_stats.groupBy(group_col).agg(
        collect_list(struct(day_col, "n", "total")).alias("cells")
    )
    series_arrays = series.select(
        col(f"cells.{day_col}").alias("day"), "cells.n", "cells.total"
    )

    solution = (
        _solve_day_effects(*_build_normal_equations(series_arrays, dates))
        if dates
        else []
    )
    effects = pa.array(solution, pa.float64(), from_pandas=True)
    return df.sparkSession.createDataFrame(day_counts.append_column("effect", effects))


def _build_normal_equations(
    series: DataFrame, dates: list[date]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the day adjacency matrix, weighted by shared groups, and group-demeaned daily sums."""
    n_days = len(dates)
    date_index = pd.Index(dates)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = np.zeros((n_days, n_days + 1))
        for batch in batches:
            exploded = batch.reset_index(drop=True).explode(["day", "n", "total"])
            indices = exploded.index, date_index.get_indexer(exploded["day"])
            counts, totals = np.zeros((2, len(batch), n_days))
            counts[indices], totals[indices] = exploded["n"], exploded["total"]
            weights = counts / counts.sum(axis=1, keepdims=True)
            terms[:, :n_days] += weights.T @ counts
            terms[:, n_days] += totals.sum(axis=0) - weights.T @ totals.sum(axis=1)
        nonzero_indices = np.flatnonzero(terms)
        yield pd.DataFrame(
            {"slot": nonzero_indices, "term": terms.flat[nonzero_indices]}
        )

    partial_sums = series.mapInPandas(aggregate_partition, "slot long, term double")
    summed = partial_sums.groupBy("slot").agg(F.sum("term").alias("term")).toArrow()
    terms = np.zeros((n_days, n_days + 1))
    terms.flat[summed["slot"].to_numpy()] = summed["term"].to_numpy()
    return terms[:, :n_days], terms[:, n_days]


def _solve_day_effects(adjacency: np.ndarray, demeaned_sums: np.ndarray) -> np.ndarray:
    """Solve for day effects with the first day fixed at zero. Days not connected to it get NaN."""
    connected = adjacency[0] > 0
    while (reachable := adjacency[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.where(connected, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], demeaned_sums[free_indices]
    )
    return effects
