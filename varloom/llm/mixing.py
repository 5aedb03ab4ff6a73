"""Mix data sources to target weights using hierarchical token budgets.

Each node (e.g. a domain) splits its budget among its children (e.g. languages) by weight. A child
with too few tokens contributes all of them, and the shortfall is redistributed to its siblings.
Only a shortfall across the whole subtree moves to the parent's siblings, so a small source does
not skew the language proportions, and a low-resource language does not skew the domain proportions.

Each leaf's documents are then repeated over epochs, each with its own seeded ordering, and tokens
are taken in that order until the leaf's budget is exhausted. The tree stays in a DataFrame
throughout, so it can have any number of leaves.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.llm.frames import columns_except
from varloom.operators.joins import join_lookup
from varloom.operators.running import running_sum, with_running_aggregates
from varloom.session import materialize

# Approximate documents per chunk when an epoch's running sum is split across tasks.
CHUNK_DOCUMENTS = 1024


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixing hierarchy: a grouping column and the relative weights of its values.

    Weights are keyed by a column value or by a tuple of values from the top level down to this one.
    Tuple keys take precedence. Values without a weight, including null, use ``default``.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise InputError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, path: Column) -> Column:
        def lookup_weight(key_type: type, key: Column) -> Column:
            entries = [
                (F.lit(list(name) if key_type is tuple else name), F.lit(float(weight)))
                for name, weight in self.weights.items()
                if isinstance(name, key_type)
            ]
            return F.create_map(*chain(*entries))[key] if entries else F.lit(None)

        value_weight = lookup_weight(str, F.element_at(path, -1))
        return F.coalesce(
            lookup_weight(tuple, path), value_weight, F.lit(float(self.default))
        )


def mix_documents(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    total_tokens: int,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample documents by weight, adding ``epoch`` (zero-based) and ``n_taken`` (tokens used).

    ``docs`` must have ``doc_id``, ``n_tokens`` and the columns in ``levels``. It is scanned several
    times, so materialize it first if it is expensive to compute. A document appears once per epoch
    in which it is sampled. Only the last document of a leaf may be truncated, so ``n_taken`` sums
    to exactly ``total_tokens``, or to all the tokens available within ``max_epochs``.

    Null values form their own node. Nodes with weight 0 and rows with null or non-positive
    ``n_tokens`` are excluded. Duplicate rows count as separate documents. The ordering depends only
    on the seed, the epoch and each row's id and token count. Existing ``epoch`` and ``n_taken``
    columns are overwritten.
    """
    rows = _with_paths(docs, levels)
    leaves = materialize(
        compute_leaf_budgets(docs, levels, total_tokens, max_epochs), "budgets"
    )
    epoch_plans = leaves.select(
        "path",
        F.expr("budget div supply").cast("int").alias("whole_epochs"),
        (F.col("budget") % F.col("supply")).alias("rest"),
        F.ceil(F.col("n_docs") / CHUNK_DOCUMENTS).alias("chunks"),
    )
    sort_hash = F.xxhash64(F.lit(seed), "whole_epochs", "doc_id", "n_tokens")
    joined = join_lookup(rows, epoch_plans, ["path"], "inner").withColumn(
        "lot", sort_hash
    )

    # Full epochs include every document, so only the final partial epoch needs sorting.
    chunk = F.floor(F.col("lot") / 2.0**64 * F.col("chunks"))
    order_by = ["lot", "doc_id"]
    with_totals = with_running_aggregates(
        joined, ["path"], order_by, chunk, before=running_sum("n_tokens")
    )
    remaining_tokens = F.col("rest") - F.col("before")
    n_epochs = F.col("whole_epochs") + (remaining_tokens > 0).cast("int")
    is_full_epoch = F.col("epoch") < F.col("whole_epochs")
    n_taken = F.when(is_full_epoch, F.col("n_tokens")).otherwise(
        F.least("n_tokens", remaining_tokens)
    )
    return (
        with_totals.where(n_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .select("row.*", "epoch", n_taken.alias("n_taken"))
    )


def compute_leaf_budgets(
    docs: DataFrame, levels: Sequence[MixLevel], total_tokens: int, max_epochs: int = 1
) -> DataFrame:
    """Return each leaf's available and allocated tokens as ``(path, n_docs, supply, budget)``."""
    if not levels or total_tokens < 0 or max_epochs < 1:
        raise InputError(
            "a mix needs a level, a budget of 0 or more, and at least one epoch"
        )
    aggregates = F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    leaves = materialize(
        _with_paths(docs, levels).groupBy("path").agg(*aggregates), "leaves"
    )
    for depth, level in enumerate(levels, 1):
        leaves = leaves.where(level.weight_of(F.slice("path", 1, depth)) > 0)

    budgets = None
    for depth, level in enumerate(levels, 1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumn("weight", level.weight_of(F.col("path")))
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        if budgets is None:
            nodes = nodes.withColumn("granted", F.lit(total_tokens).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "granted"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path")


def _with_paths(docs: DataFrame, levels: Sequence[MixLevel]) -> DataFrame:
    path = F.array(*(F.col(level.column).cast("string") for level in levels))
    row = F.struct(*columns_except(docs, ["epoch", "n_taken"]))
    return docs.where(F.col("n_tokens") > 0).select(
        row.alias("row"), path.alias("path"), "doc_id", F.col("n_tokens").cast("long")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling, capping each child at its capacity."""
    capacity, weight, parent_budget = map(F.col, ("capacity", "weight", "granted"))
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_weight = F.sum(weight).over(total_window) - F.sum(weight).over(
        running_window
    )
    is_capped = (
        F.sum(capacity).over(running_window) + capacity / weight * remaining_weight
        <= parent_budget
    )
    unallocated = parent_budget - F.sum(
        F.when(F.col("full"), capacity).otherwise(0)
    ).over(total_window)
    uncapped_weight = F.sum(F.when(~F.col("full"), weight))
    # Round the running total rather than each share, so the shares sum exactly to the budget.
    running_total = F.floor(
        unallocated
        * (uncapped_weight.over(running_window) / uncapped_weight.over(total_window))
        + 0.5
    )
    share = F.col("reached") - F.coalesce(
        F.lag("reached").over(sibling_window), F.lit(0)
    )
    budget = F.when(F.col("full"), capacity).otherwise(F.least(share, capacity))
    nodes = nodes.withColumn("full", is_capped).withColumn("reached", running_total)
    return nodes.select("path", budget.alias("budget"))
