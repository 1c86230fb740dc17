"""A Merkle manifest of a table: one root digest for all rows, and a proof for each row.

The rows of each group, in order, are the leaves of a tree: runs of
``FANOUT`` consecutive nodes become the digest of their joined digests until one
node is left. The tops of the groups, in order of the group's name, are joined in the
same way to one root. A row's path holds, level by level, the digests that stand
before and after its node within the run. Whoever has a row, its path and the
root can prove that the row belongs to the table unchanged: :func:`folded`.

On each level, the first node of every run (slot zero) computes the places of its
siblings from slot offsets, an equijoin brings them together, and the run emits its
parent. All keys of these joins are places, which are unique, so one group may
hold most of the rows. Places come from a range partitioning by group and order:
a partition knows its rows' places as soon as the sizes of those before it are known.

NULL groups come first and form a group of their own. Repeated rows are leaves of
their own beside each other. An empty table has no leaves and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.staging import staged
from eventgate.plans.steps import broadcast_if_small

FANOUT = 16
_DIGEST_LETTERS = 64


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: a dash for NULL, else length in bytes, colon and text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf with this path leads to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's run up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Each leaf's place within its tree, from 0, and the number of leaves there.

    ``leaves`` has a ``tree``, a ``digest`` and the struct ``item``, whose first field gives the order.
    """
    order = [F.col("tree"), F.col("item")["order"], F.col("digest")]
    rows = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    # One row for each part of each tree; a part's leaves follow those of all parts before it.
    parts = staged(
        parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")),
        "parts",
    )
    few = broadcast_if_small(parts)
    return rows.join(parts if few is None else few, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "item")


def _runs(nodes: DataFrame) -> DataFrame:
    """The runs of one level: digests and items of their nodes, and the parent's digest and place."""
    slot_zero = nodes.filter(F.col("place") % FANOUT == 0)
    last = F.least(F.col("place") + FANOUT, F.col("size")) - 1
    siblings = slot_zero.select("tree", (F.col("place") / FANOUT).cast("long").alias("parent"), F.explode(F.sequence("place", last)).alias("place"))
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "item")), lambda a, b: (a.place - b.place).cast("int"))
    runs = siblings.join(nodes, ["tree", "place"]).groupBy("tree", "parent", "size").agg(members.alias("members"))
    digests = F.array_join("members.digest", "")
    # A tree of one node is complete and passes through the levels that others still need.
    return runs.select(
        "tree", "parent", "size", digests.alias("digests"), F.col("members.item").alias("items"),
        F.when(F.col("size") == 1, digests).otherwise(F.sha2(digests, 256)).alias("digest"),
    )


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of runs from the leaves up, and the top of each tree."""
    nodes, levels = _placed(leaves), []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or not levels:
        levels.append(staged(_runs(nodes), "runs"))
        largest = -(-largest // FANOUT)
        nodes = levels[-1].select(
            "tree", F.col("parent").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"), "digest", F.lit(None).cast("struct<order:int>").alias("item")
        )
    return levels, nodes.select("tree", "digest")


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves' items with their paths, from the tops' paths down; further columns of ``tops`` are passed on."""
    passed = [name for name in tops.columns if name not in ("tree", "path")]
    found = tops.withColumn("parent", F.lit(0).cast("long"))
    for runs in reversed(levels):
        begin = F.col("slot") * _DIGEST_LETTERS
        step = F.struct(
            F.substring("digests", F.lit(1), begin).alias("before"),
            F.substring("digests", begin + _DIGEST_LETTERS + 1, F.length("digests")).alias("after"),
        )
        found = (
            runs.drop("digest").join(found, ["tree", "parent"])
            .select("*", F.posexplode("items").alias("slot", "item"))
            .select(
                "tree", (F.col("parent") * FANOUT + F.col("slot")).alias("parent"), F.substring("digests", begin + 1, F.lit(_DIGEST_LETTERS)).alias("leaf"), "item",
                F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path")).alias("path"), *passed,
            )
        )
        if runs is not levels[0]:
            found = found.drop("leaf", "item")
    return found.drop("parent")


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` of every row with its ``leaf``, ``subroot``, ``root`` and ``path``."""
    item = F.struct(order.alias("order"), F.struct(*keep).alias("kept"))
    # An equals sign before each name leaves the empty text, first in order, to the NULL group.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    # Staged, as range partitioning reads its input twice.
    levels, tops = _grown(staged(rows.select(tree.alias("tree"), digest.alias("digest"), item.alias("item")), "digests"))
    upper, root = _grown(tops.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("order")).alias("item")))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    subroots = _with_paths(upper, root.select("tree", F.col("digest").alias("root"), no_path.alias("path")))
    tops = subroots.select(F.col("item.order").alias("tree"), F.col("leaf").alias("subroot"), "root", "path")
    return _with_paths(levels, tops).select("item.kept.*", "leaf", "subroot", "root", "path")
