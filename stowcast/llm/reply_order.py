"""Compute depth-first order in a forest of any depth and width (Tarjan and Vishkin, 1985).

An Euler tour enters and exits each node once, and each step's predecessor follows from the node's
parent, previous sibling or last child. Pointer jumping then computes prefix sums along the tour:
first locally within each block of consecutive steps, which resolves most trees, and then with
self-joins for tours that cross block boundaries. At most one block's steps ever point to the same
step, so no join has a hot key, regardless of tree size or fan-out.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.llm.tasks import prepare_workers
from stowcast.operators.joins import broadcast_if_small
from stowcast.sources.scratch import materialize, materialize_by_column

_PREFIX_SUM_COLUMNS = ("entered", "depth")
_NO_STEP = -1


def _enter_step_id(node_col: str) -> Column:
    return F.col(node_col) * 2


def _exit_step_id(node_col: str) -> Column:
    return F.col(node_col) * 2 + 1


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return each ``step``, its predecessor ``before``, and its ``entered, depth`` increments."""
    sibling_key = F.struct("tree", "parent").alias("family")
    prev_siblings = nodes.select(
        (F.col("node") + 1).alias("node"), sibling_key, F.col("node").alias("elder")
    )
    last_children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.max("node").alias("youngest")
    )
    linked_nodes = (
        nodes.select("node", "parent", sibling_key)
        .join(prev_siblings, ["node", "family"], "left")
        .join(last_children, "node", "left")
    )

    def build_step(
        step_id: Column, prev_id: Column, entered: int, depth: int
    ) -> Column:
        increments = F.expr(f"{entered}L AS entered"), F.expr(f"{depth}L AS depth")
        return F.struct(step_id.alias("step"), prev_id.alias("before"), *increments)

    enter_step = build_step(
        _enter_step_id("node"),
        F.coalesce(_exit_step_id("elder"), _enter_step_id("parent")),
        1,
        1,
    )
    exit_step = build_step(
        _exit_step_id("node"),
        F.coalesce(_exit_step_id("youngest"), _enter_step_id("node")),
        0,
        -1,
    )
    return linked_nodes.select(F.inline(F.array(enter_step, exit_step)))


def _pointer_jump_in_block(block: pa.Table) -> pa.Table:
    """Accumulate prefix sums until every pointer reaches the tour's start or leaves the block."""
    block = block.sort_by("step")
    step_ids = block["step"].to_numpy()
    prev_ids = block["before"].fill_null(_NO_STEP).to_numpy().copy()
    sums = np.column_stack([block[name].to_numpy() for name in _PREFIX_SUM_COLUMNS])
    while len(
        in_block := np.flatnonzero(
            (prev_ids >= step_ids[0]) & (prev_ids <= step_ids[-1])
        )
    ):
        prev_indices = np.searchsorted(step_ids, prev_ids[in_block])
        sums[in_block] += sums[prev_indices]
        prev_ids[in_block] = prev_ids[prev_indices]
    pointers = pa.array(prev_ids, mask=prev_ids == _NO_STEP)
    return pa.table(
        {"step": step_ids, "before": pointers, **dict(zip(_PREFIX_SUM_COLUMNS, sums.T))}
    )


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, doubling the span of every unresolved step."""
    pending = steps.filter(F.col("before").isNotNull()).alias("a")
    predecessors = steps.alias("b")
    extended = pending.join(predecessors, F.col("a.before") == F.col("b.step")).select(
        "a.step",
        "b.before",
        *(
            (F.col(f"a.{name}") + F.col(f"b.{name}")).alias(name)
            for name in _PREFIX_SUM_COLUMNS
        ),
    )
    return (
        steps.filter(F.col("before").isNull()).unionByName(extended).hint("rebalance")
    )


def depth_first_order(nodes: DataFrame, steps_per_block: int = 32_768) -> DataFrame:
    """Return ``node, position, depth``, with position and depth zero-based within each ``tree``.

    ``nodes`` must have the columns ``tree, node, parent`` and no negative ids. Siblings must have
    consecutive ids in sibling order; the parentless nodes of a tree also count as siblings.
    ``steps_per_block`` limits how much a task holds in memory and does not affect the result.
    """
    prepare_workers()
    tour = _build_euler_tour(nodes)
    blocks = tour.withColumn("block", F.expr(f"step div {steps_per_block}")).groupBy(
        "block"
    )
    steps = materialize_by_column(
        blocks.applyInArrow(_pointer_jump_in_block, tour.schema.toNullable())
    )

    is_pending = F.col("before").isNotNull()
    is_enter_step = F.col("step") % 2 == 0
    pending = steps.filter(is_pending)
    resolved = steps.filter(~is_pending)
    referenced = broadcast_if_small(
        pending.select(F.col("before").alias("step")), pending.count()
    )
    cross_block = materialize(
        pending.unionByName(resolved.join(referenced, "step", "left_semi"))
    )
    while not cross_block.filter(is_pending & is_enter_step).isEmpty():
        cross_block = materialize(_pointer_jump(cross_block))
    prefix_sums = resolved.join(referenced, "step", "left_anti").unionByName(
        cross_block
    )
    return prefix_sums.filter(is_enter_step).select(
        F.shiftright("step", 1).alias("node"),
        (F.col("entered") - 1).alias("position"),
        (F.col("depth") - 1).alias("depth"),
    )
