"""Iterative message passing over the airport graph."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count, explode, lit

from legwork.functions.columns import alias_columns
from legwork.functions.text import all_non_empty
from legwork.operators.lookups import lookup
from legwork.schemas import ROUTE
from legwork.session import settings
from legwork.storage import WorkFolder, checkpoint

Step = Callable[[DataFrame], DataFrame]

# Let identical steps reuse generated code, and skip constraint propagation, which gains nothing across iterations.
_LOOP_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def filter_valid_links(segments: DataFrame) -> DataFrame:
    """Return segments whose origin and destination are non-empty and different."""
    return segments.where(all_non_empty(*ROUTE) & (col("origin") != col("destination")))


class Links:
    """Directed edges from ``origin`` to ``destination``, used to propagate state keyed by ``airport``.

    Every airport, including those in ``also``, gets a self-loop with ``stays`` set to true. Each step is then one
    inner join and one aggregation, so several steps form a single plan that distributes the edges once. Messages
    to a hub are combined map-side, and adaptive query execution can split either side of the join.
    """

    def __init__(self, edges: DataFrame, also: DataFrame | None = None):
        edges = checkpoint(edges)
        airports = edges.select(explode(array(*ROUTE)).alias("airport"))
        airports = (
            airports.union(also.select("airport")) if also is not None else airports
        )
        self_loops = airports.distinct().select(
            *alias_columns(origin="airport", destination="airport", stays=lit(True))
        )
        self._rows = lookup(
            edges.withColumn("stays", lit(False)).unionByName(
                self_loops, allowMissingColumns=True
            )
        )
        self._stored_state: WorkFolder | None = None

    def step(
        self, agg_exprs: list[Column], send_condition: Column, per: Sequence[str] = ()
    ) -> Step:
        """Build one message-passing step for state keyed by ``airport`` and the ``per`` columns.

        Each row is sent to its own airport and along every outgoing edge that satisfies ``send_condition``,
        together with that edge's columns. ``agg_exprs`` aggregates the incoming messages.
        """
        join_condition = (col("airport") == col("origin")) & (
            col("stays") | send_condition
        )
        group_cols = [*per, col("destination").alias("airport")]
        return (
            lambda state: state.join(self._rows, join_condition)
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )

    def run(
        self, state: DataFrame, step: Step, times: int, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Run ``times`` iterations of ``step``, replace the stored state, and return it with its observed metrics."""
        for _ in range(times):
            state = step(state)
        previous_folder, self._stored_state = self._stored_state, WorkFolder(
            state.sparkSession, "walk"
        )
        observation = Observation()
        with settings(state.sparkSession, _LOOP_SETTINGS):
            stored = self._stored_state.store(
                state.observe(observation, *alias_columns(rows=count("*"), **metrics))
            )
        if previous_folder:
            previous_folder.remove()
        return stored, observation.get
