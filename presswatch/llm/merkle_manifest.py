"""Merkle manifest of a dataset: one hash that stands for all rows, and for each
row the few sibling hashes that prove it belongs to the dataset.

Rows form one tree per branch (a language, a source), and the branches' roots form
the last one. Nodes lie in order, one per row; within a block of consecutive rows
each level needs only lag and lead columns at that level's fixed offset: they give a
node its siblings, and the first child's row hashes the parent. The blocks' tops are
the rows of the next pass, thousands of times fewer, so a branch of any size spreads
over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from presswatch.llm.support import join_by_size, saved

#: Children of a node, and nodes of a block at most.
FANOUT, BLOCK_ROWS = 2, 4096


def leaf_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to, level by level beside its ``siblings``."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their place ``at`` in their ``branch``, from 0 by ``key``, and the
    branch's ``size``. Only counts per task and branch are compared between tasks."""
    order = ["branch", "key", "hash", "tie"]  # the last one spreads repeated rows
    nodes = saved(nodes.withColumn("tie", F.monotonically_increasing_id()))
    laid = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("serial", F.monotonically_increasing_id())
    laid = saved(laid.select("*", F.shiftright("serial", 33).alias("task")).drop("tie"))
    runs = laid.groupBy("branch", "task").agg(F.count("*").alias("n"), F.min("serial").alias("first"))
    branch = Window.partitionBy("branch")
    earlier = F.sum("n").over(branch.orderBy("task")) - F.col("n")
    runs = saved(runs.select("branch", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(branch).alias("size")))
    return join_by_size(laid, runs, ["branch", "task"], "inner").withColumn("at", F.col("serial") + F.col("shift")).drop("serial", "shift", "task")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with the siblings on their way up ``levels`` levels (``path``), and
    ``top``: the hash reached, on the row of each block's first node."""
    block = Window.partitionBy("branch", F.expr(f"at div {fanout**levels}")).orderBy("at")
    nodes = nodes.withColumn("top", F.col("hash"))
    for level in range(levels):
        step = fanout**level
        slot, goes_on = F.expr(f"at div {step} % {fanout}"), F.col("size") > step
        before = [F.when(slot >= j, F.lag("top", j * step).over(block)) for j in range(fanout - 1, 0, -1)]
        after = [F.when(slot < fanout - j, F.lead("top", j * step).over(block)) for j in range(1, fanout)]
        nodes = nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})
        beside = F.when(goes_on & (F.col("at") % step == 0), F.struct("before", "after"))
        parent = F.when(F.col("at") % (step * fanout) == 0, F.sha2(F.concat("top", "after"), 256))
        nodes = nodes.withColumns({f"beside{level}": beside, "top": F.when(goes_on, parent).otherwise(F.col("top"))})
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = [F.last(f"beside{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    return nodes.withColumn("path", F.array_compact(F.array(*path))).drop("before", "after", *(f"beside{level}" for level in range(levels)))


def _tree(nodes: DataFrame, fanout: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (``branch``, ``key``, ``hash`` and others) with ``path`` and ``root``
    of their branch; and one row per branch with its ``root``."""
    levels = max(1, int(math.log(block_rows, fanout) + 1e-9))
    width, passes, rest = fanout**levels, [], _placed(nodes)
    while not passes or (rest.agg(F.max("size")).first()[0] or 0) > 1:
        passes.append(_climbed(rest, fanout, levels))
        tops = passes[-1].where(F.col("at") % width == 0)
        rest = saved(tops.select("branch", F.expr(f"at div {width}").alias("at"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("hash")))
    roots = rest.select("branch", F.col("hash").alias("root"))
    above = rest.select("branch", F.col("at").alias("block"), F.array().cast("array<struct<before string, after string>>").alias("higher"), F.col("hash").alias("root"))
    for climbed in reversed(passes):
        found = join_by_size(climbed.withColumn("block", F.expr(f"at div {width}")), above, ["branch", "block"], "inner", F.size("higher") + 1)
        found = found.withColumn("path", F.concat("path", "higher"))
        if climbed is not passes[0]:
            above = saved(found.select("branch", F.col("at").alias("block"), F.col("path").alias("higher"), "root"))
    return found.drop("block", "higher", "top", "at", "size"), roots


def merkle_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", branch: str = "lang", received: list[str | Column] | None = None,
                    fanout: int = FANOUT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``leaf`` (hash of ``columns``), ``siblings``
    (``struct<before, after>`` for each level), ``subroot`` of its branch and ``root``.

    ``received`` gives the same values as another copy of the data holds them; then
    ``folded_root`` is the root that they lead to, and ``verified`` tells whether it is
    the right one. Rows of a branch ascend by ``key``, null first, ties by their leaf;
    branches ascend bytewise, null first. Every ``fanout`` consecutive nodes have one
    parent, and the last run may be shorter. Repeated rows are leaves of their own. An
    empty table gives no rows.
    """
    # A leading mark tells a null branch from an empty name and keeps the order.
    name = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit(""))
    shown = [] if received is None else [leaf_hash(received).alias("received")]
    leaves, subroots = _tree(docs.select(name.alias("branch"), F.col(key).alias("key"), leaf_hash(columns).alias("hash"), *shown), fanout, block_rows)
    tops, _ = _tree(subroots.select(F.lit("").alias("branch"), F.col("branch").alias("key"), F.col("root").alias("hash")), fanout, block_rows)
    tops = saved(tops.select(F.col("key").alias("branch"), F.col("hash").alias("subroot"), F.col("path").alias("last"), F.col("root").alias("all")))
    rows = join_by_size(leaves, tops, "branch", "inner", F.size("last") + 1)
    rows = rows.select(F.col("key").alias(key), F.col("hash").alias("leaf"), F.concat("path", "last").alias("siblings"), "subroot", F.col("all").alias("root"), *(["received"] if shown else []))
    if shown:
        rows = rows.withColumn("folded_root", folded(F.col("received"), F.col("siblings"))).withColumn("verified", F.col("folded_root") == F.col("root"))
    return rows.drop("received")


def proof_digest(siblings: Column) -> Column:
    """One hash for a row's whole proof."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
