"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. A node's capacity is at most ``max_epochs`` times the tokens in its subtree.
Any excess is redistributed to its siblings by weight, and a shortfall reaches the parent only if all are at capacity.
Each leaf then samples its documents epoch by epoch, in a seeded order per epoch, until its quota is met.

Only token counts are shuffled. Documents are joined to a lookup with one small row per leaf and filtered in place.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from legwork.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    coalesce_zero,
    named_struct,
)
from legwork.llm.corpus import temp_column_name, uniform, words
from legwork.operators.lookups import lookup, measure
from legwork.storage import WorkFolder, store


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to their siblings.

    Keys of ``weights`` are node names or full paths from the root, given as tuples. Paths take precedence.
    """

    name: ColumnOrName
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight_of(self, path: Column) -> Column:
        weight = when(lit(False), 0.0)
        for key in sorted(self.weights, key=lambda key: not isinstance(key, tuple)):
            names, subpath = (
                (key, path)
                if isinstance(key, tuple)
                else ((key,), F.slice(path, -1, 1))
            )
            weight = weight.when(
                subpath == lit(list(names)).cast("array<string>"),
                float(self.weights[key]),
            )
        return weight.otherwise(float(self.default))


@dataclass(frozen=True)
class Mixture:
    """The sampled rows and a plan listing the ``documents``, ``available`` tokens and ``quota`` of each ``leaf``."""

    rows: DataFrame
    plan: DataFrame


def _allocate_child_quotas(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: children get the same quota per unit weight, up to their capacity.

    Children are sorted by capacity per unit weight. Each prefix gives a candidate fill level, assuming that it is
    saturated and the other children share the remaining budget. The highest candidate is the correct level.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(capacity / weight, "path")
    saturated_capacity = coalesce_zero(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = parent_window.orderBy((capacity / weight).desc(), desc("path"))
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        children.join(parents.toDF("parent", "budget"), "parent")
        .withColumn("fill", (col("budget") - saturated_capacity) / remaining_weight)
        .select(
            "path",
            least(capacity, weight * F.max("fill").over(parent_window)).alias("quota"),
        )
    )


def _with_quotas(
    leaves: DataFrame, levels: Sequence[Level], budget: int, max_epochs: float
) -> DataFrame:
    """Add leaf quotas by summing capacities bottom-up, skipping zero-weight nodes, then allocating top-down."""
    nodes = leaves.select(
        *alias_columns(path="leaf", capacity=floor(col("available") * max_epochs))
    )
    tree = []
    for depth, level in reversed(list(enumerate(levels))):
        weighted = nodes.withColumns(
            {
                "weight": level.weight_of(col("path")),
                "parent": F.slice("path", 1, depth),
            }
        )
        tree.append(weighted.where("weight > 0"))
        nodes = (
            tree[-1]
            .groupBy(col("parent").alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
        )
    quotas = nodes.select("path", lit(float(budget)))
    for children in reversed(tree):
        quotas = _allocate_child_quotas(quotas, children)
    rounded_quota = coalesce_zero(F.round("quota").cast("long"))
    return leaves.join(quotas.toDF("leaf", "quota"), "leaf", "left").withColumn(
        "quota", rounded_quota
    )


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, epochs: DataFrame, draw: Column
) -> DataFrame:
    """Return the random draw at which each leaf's partial epoch meets the remaining quota, ``rest``.

    Tokens are first summed per range of draws, and only the range containing the cutoff is then sorted.
    For a leaf with n documents, each step sorts about sqrt(n) rows in one window partition.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("leaf", "rest", order_col).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - col("tokens")
        return (
            totals.withColumn("rest", col("rest") - preceding)
            .where("0 < rest and rest <= tokens")
            .drop("tokens")
        )

    slice_id = floor(draw * ceil(sqrt("documents")))
    draws = token_counts.join(epochs, "leaf").withColumns(
        {"draw": draw, "slice": slice_id}
    )
    cutoff_slices = lookup(find_cutoff(draws, "slice"))
    return find_cutoff(
        draws.drop("rest").join(cutoff_slices, ["leaf", "slice"]), "draw"
    ).select("leaf", "draw")


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    tokens: ColumnOrName | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Mixture:
    """Sample about ``budget`` tokens (by default ``budget_share`` of the corpus), weighted according to ``levels``.

    A row appears once per zero-based ``epoch`` that selects it, with ``draw`` as its sort key in that epoch. ``tokens``
    is the token count column and defaults to the word count. Each leaf meets its quota, overshooting by less than one
    document. If the budget exceeds the total capacity, every leaf contributes ``max_epochs`` epochs.

    Null is a valid node name. Documents with no tokens, such as null texts, are never selected.
    Duplicate rows count separately. Rows with the same id and text get the same draw, so they are selected together.
    """
    leaf_col = temp_column_name()
    key_col = temp_column_name()
    rule_col = temp_column_name()
    n_tokens = size(words(text_col)) if tokens is None else as_column(tokens)
    has_tokens = col(text_col).rlike(r"\S") if tokens is None else n_tokens > 0
    path = array(*(as_column(level.name).cast("string") for level in levels))
    keyed = docs.where(has_tokens).withColumns(
        {leaf_col: path, key_col: xxhash64(id_col, text_col, lit(seed))}
    )

    with WorkFolder(docs.sparkSession, "mixing") as folder:
        counts = folder.store(
            keyed.select(
                *alias_columns(leaf=leaf_col, key=key_col, tokens=n_tokens.cast("long"))
            )
        )
        leaf_totals = counts.groupBy("leaf").agg(
            *alias_columns(documents=count("*"), available=F.sum("tokens"))
        )
        leaves = measure(leaf_totals, total=coalesce_zero(F.sum("available")))
        budget = (
            round(budget_share * leaves.aggregates["total"])
            if budget is None
            else budget
        )
        plan = store(_with_quotas(leaves.rows, levels, budget, max_epochs))

        full_epochs, remainder = call_function("div", "quota", "available"), col(
            "quota"
        ) % col("available")
        epochs = measure(
            plan.where("quota > 0").select(
                "leaf", "documents", *alias_columns(whole=full_epochs, rest=remainder)
            )
        )
        cutoffs = _find_partial_epoch_cutoffs(
            counts, epochs.lookup, uniform("key", "whole")
        )
        limits = epochs.rows.join(cutoffs, "leaf", "left")
        rules = lookup(
            limits.select(
                col("leaf").alias(leaf_col),
                named_struct(whole="whole", last_draw="draw").alias(rule_col),
            )
        )

    full_epochs = col(rule_col)["whole"]
    cutoff = col(rule_col)["last_draw"]
    sampled = (
        keyed.join(rules, leaf_col)
        .withColumn("epoch", explode(sequence(lit(0), full_epochs)))
        .withColumn("draw", uniform(key_col, "epoch"))
        .where((col("epoch") < full_epochs) | (col("draw") <= cutoff))
    )
    return Mixture(sampled.drop(leaf_col, key_col, rule_col), plan)
