"""Weighted PageRank with a guaranteed bound on the relative error."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
)
from legwork.network.links import Links, filter_valid_links
from legwork.operators.lookups import measure
from legwork.operators.segments import deduplicate_segments
from legwork.schemas import ROUTE
from legwork.storage import checkpoint

DAMPING = 0.85
RANK_TOLERANCE = 0.001

_STEPS_PER_CHECK = 8


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(col(column) * float(weight) for column, weight in zip(columns, weights))


def _update_scores(
    state: DataFrame, metrics: dict, residual_cols: list[str]
) -> tuple[DataFrame, float, float]:
    """Add the residuals to ``score``. Return the new state, its maximum absolute residual and the total score.

    Unit weights give plain power iteration. Weights that minimise the squared residual (GMRES) usually
    save two thirds of the iterations, and are used whenever they leave a smaller L1 residual.
    """
    gram_matrix = np.array(metrics["products"])
    diff_matrix = -np.diff(np.eye(len(residual_cols)), axis=0)
    gmres_weights = np.linalg.lstsq(
        diff_matrix @ gram_matrix @ diff_matrix.T,
        diff_matrix @ gram_matrix[0],
        rcond=None,
    )[0]

    def apply_weights(weights: np.ndarray) -> DataFrame:
        residual = col(residual_cols[0]) - _weighted_sum(
            residual_cols, weights @ diff_matrix
        )
        return state.withColumns(
            {
                "score": col("score") + _weighted_sum(residual_cols, weights),
                residual_cols[-1]: residual,
            }
        )

    for weights in (gmres_weights, np.ones_like(gmres_weights)):
        scores = apply_weights(weights)
        abs_residual = F.abs(residual_cols[-1])
        l1_residual, max_residual, total_score = scores.agg(
            F.sum(abs_residual), F.max(abs_residual), F.sum("score")
        ).first()
        if l1_residual <= metrics["last_wave"]:
            break
    return scores, max_residual, total_score


def page_rank(segments: DataFrame) -> DataFrame:
    """Compute each linked airport's PageRank, weighting links by their number of distinct segments.

    The solution of ``score = 1 + damping * inflow`` is proportional to the PageRank, so dangling nodes
    (airports without departures) need no separate pass. The residual of this equation is propagated
    along the links and damped at each step. The maximum residual bounds the relative error of every
    score; normalising the scores to sum to 1 at most doubles that bound.
    """
    link_weights = checkpoint(
        deduplicate_segments(filter_valid_links(segments), *ROUTE)
        .groupBy(*ROUTE)
        .count()
    )
    endpoints = explode_records(
        struct("origin", "count"),
        named_struct(origin="destination", count=lit(0).cast("long")),
    )
    airports = measure(
        link_weights.select(endpoints)
        .groupBy("origin")
        .agg(F.sum("count").alias("out_segments"))
    )
    scores = airports.rows.select(
        *alias_columns(airport="origin", score=lit(0.0)), "out_segments"
    )
    if not airports.count:
        return scores
    transition_weight = (DAMPING * col("count") / col("out_segments")).alias("share")
    network = Links(
        link_weights.join(airports.lookup, "origin").select(*ROUTE, transition_weight)
    )

    def get_previous(column: str) -> Column:
        return F.max(when(col("stays"), col(column)))

    # Each step appends the newly propagated residual and drops the oldest.
    residual_cols = [f"wave_{index}" for index in range(_STEPS_PER_CHECK + 1)]
    carried_cols = {
        "score": "score",
        "out_segments": "out_segments",
        **dict(pairwise(residual_cols)),
    }
    inflow = coalesce_zero(F.sum(col(residual_cols[-1]) * col("share"))).alias(
        residual_cols[-1]
    )
    step = network.step(
        [
            *[
                get_previous(column).alias(name)
                for name, column in carried_cols.items()
            ],
            inflow,
        ],
        lit(True),
    )
    gram_matrix = array(
        *[
            array(*[expr(f"sum({min(a, b)} * {max(a, b)})") for b in residual_cols])
            for a in residual_cols
        ]
    )

    scores = scores.withColumns(dict.fromkeys(residual_cols, lit(1.0)))
    max_residual = 1.0
    total_score = 0.0
    while max_residual > RANK_TOLERANCE / (2 + RANK_TOLERANCE):
        state_and_metrics = network.run(
            scores,
            step,
            _STEPS_PER_CHECK,
            products=gram_matrix,
            last_wave=F.sum(F.abs(residual_cols[-1])),
        )
        scores, max_residual, total_score = _update_scores(
            *state_and_metrics, residual_cols
        )
    return scores.select(
        "airport", (col("score") / total_score).alias("score"), "out_segments"
    )
