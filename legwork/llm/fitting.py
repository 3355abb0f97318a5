"""Utilities for fitting small models in a single process: bounded sampling and an optimiser for smooth losses."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from legwork.llm.corpus import uniform
from legwork.operators.lookups import measure

_MIN_TEXTS = 32
_LBFGS_HISTORY_SIZE = 8


def sample_by_hash(
    df: DataFrame, key: str, max_rows: int, seed: int = 0, per: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``, adding the sort key ``place``. Smaller inputs are kept whole.

    With ``per``, stratify by that column: each non-null value gets an equal quota, so rare values are not missed.
    """
    if per:
        strata = measure(df.groupBy(per).agg(count("*").alias("population")))
        population_df = df.join(strata.lookup, per)
        population = col("population") * strata.count
    else:
        population_df, population = df, lit(df.count())
    ranked_df = population_df.select(
        *df.columns, (uniform(key, lit(seed)) * population).alias("place")
    )
    return (
        ranked_df.where(col("place") < max_rows)
        .orderBy("place", *df.columns)
        .limit(max_rows)
    )


def collect_texts(sample_df: DataFrame, text_col: str, max_bytes: int) -> pa.Table:
    """Collect sampled rows in ``place`` order, up to a cumulative text size of ``max_bytes``.

    Texts larger than 1/32 of ``max_bytes`` are skipped.
    """
    text_bytes = octet_length(text_col)
    sort_cols = ["place", *sample_df.drop("place").columns]
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    eligible_df = sample_df.where(text_bytes <= max_bytes // _MIN_TEXTS).withColumn(
        "so_far", cumulative_bytes
    )
    return eligible_df.where(col("so_far") <= max_bytes).drop("so_far").toArrow()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed binary cross-entropy and its gradient with respect to the logits."""
    return (np.logaddexp(0, logits) - targets * logits).sum(), sigmoid(logits) - targets


def minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int, steps: int
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, starting from zero. ``loss`` must return its value and gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = loss(params)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta

        while (expected_decrease := -gradient @ direction) > 1e-7 * max(value, 1):
            next_value, next_gradient = loss(params + direction)
            if next_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        params = params + direction
        value = next_value
        gradient = next_gradient
    return params
