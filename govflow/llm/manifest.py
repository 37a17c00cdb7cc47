"""A Merkle manifest of a data set: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree per group, and the groups' roots those of a
last tree.  The trees are worked out by time-forward processing.  Every node
sends its digest, as a message with its parent's label, to a priority queue
that hands messages out in order of labels, so that a parent gets all its
children's digests at once.  A sweep in reverse order then sends down to each
node the digests it needs to reach the root.

Between tasks the queue is Spark's sorted shuffle, which spills to disk: a task
gets one subtree of ``SUBTREE`` levels in order of its leaves, and its top node
is a leaf of the next round.  Inside a task it is a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govflow.llm.common import stored

FAN_OUT = 8
SUBTREE = 5
LEAVES = FAN_OUT ** SUBTREE
PATH = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of values one after the other, in lower-case hex.

    Each is written as its length in bytes, a colon and the value as text; null is a dash.
    """
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                                        F.lit("-")) for v in values]).cast("binary"), 256)


def climb(leaves: list[str], height: int) -> Iterator[tuple[int, int, list[str]]]:
    """Each inner node of a tree in order of labels (level, number), with its children's digests.

    The last of them, of level ``height``, is the root.
    """
    queue = [((1, i // FAN_OUT), i, leaf) for i, leaf in enumerate(leaves)]  # in order, so already a heap
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, number = label
        yield level, number, children
        if level < height:
            heapq.heappush(queue, ((level + 1, number // FAN_OUT), number, sha256("".join(children).encode()).hexdigest()))


def descend(nodes: list[tuple[int, int, list[str]]]) -> list[list[tuple[str, str]]]:
    """For each leaf, level by level up to the root, the digests before and after its own.

    Takes the nodes of ``climb``; each sends its path to its children.
    """
    queue = [((-nodes[-1][0], -nodes[-1][1]), [])]
    paths = []
    for level, number, children in reversed(nodes):
        label, above = heapq.heappop(queue)
        assert label == (-level, -number)
        for i in reversed(range(len(children))):
            path = [("".join(children[:i]), "".join(children[i + 1:])), *above]
            if level == 1:
                paths.append(path)
            else:
                heapq.heappush(queue, ((1 - level, -number * FAN_OUT - i), path))
    return paths[::-1]


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]).cast("binary"), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, one after the other from the leaf's level up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def numbered(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place in its tree from 0.

    Rows are sorted across tasks by ranges, and only the number of rows of each
    tree in each task is added up, so a tree may hold nearly all rows.
    """
    dealt = stored(leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    runs = dealt.groupBy(tree, "_part").agg(F.count("_row").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col(tree).alias("_tree"), F.col("_part").alias("_p"), "_first",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return dealt.join(runs, dealt[tree].eqNullSafe(runs["_tree"]) & (dealt["_part"] == runs["_p"])) \
        .select(*leaves.columns, (F.col("_before") + F.col("_row") - F.col("_first")).alias("at"))


def _levels(n: int) -> int:
    """How often runs of ``FAN_OUT`` nodes are joined until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN_OUT), levels + 1
    return levels


def _subtree_roots(nodes: DataFrame) -> DataFrame:
    """One row per subtree with the digest of its top node; ``nodes`` has tree, n, at, node."""
    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        height = min(_levels(int(group["n"].iloc[0])), SUBTREE)
        node = group["node"].iloc[0]
        if height:
            *_, (_, _, children) = climb(group["node"].tolist(), height)
            node = sha256("".join(children).encode()).hexdigest()
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "n": -(-group["n"].iloc[:1] // LEAVES),
                             "at": group["at"].iloc[:1] // LEAVES, "node": node})

    return nodes.groupBy("tree", F.floor(F.col("at") / LEAVES)).applyInPandas(top, "tree string, n long, at long, node string")


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add each node's ``path`` to its tree's root; ``above`` has the paths of the subtrees' top nodes."""
    def down(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        height = min(_levels(int(group["n"].iloc[0])), SUBTREE)
        paths = descend(list(climb(group["node"].tolist(), height))) if height else [[]] * len(group)
        return group.assign(path=[[{"before": before, "after": after} for before, after in path] for path in paths])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    inside = nodes.groupBy("tree", F.floor(F.col("at") / LEAVES)).applyInPandas(down, f"{schema}, path {PATH}")
    # A row per subtree: the stored size tells Spark whether to broadcast it.
    tops = stored(above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("_rest")))
    return inside.join(tops, inside["tree"].eqNullSafe(tops["_tree"]) & (F.floor(inside["at"] / LEAVES) == tops["_at"])) \
        .select(*nodes.columns, F.concat("path", "_rest").alias("path"))


def with_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each leaf with its ``path`` to its tree's root, and the trees' roots.

    ``leaves`` has ``tree``, ``at`` (from 0 without gaps in each tree) and
    ``node``, the digest; other columns are kept.  Runs of eight nodes, the last
    of a level may be shorter, become one digest until one node is left.  A tree
    of one leaf is that leaf.
    """
    sizes = leaves.groupBy(F.col("tree").alias("_tree")).agg(F.count("at").alias("n"))
    nodes = leaves.join(sizes, leaves["tree"].eqNullSafe(sizes["_tree"])).drop("_tree")
    rounds = [nodes]
    rounds.append(stored(_subtree_roots(nodes.select("tree", "n", "at", "node"))))
    while rounds[-1].where("n > 1").limit(1).count():
        rounds.append(stored(_subtree_roots(rounds[-1])))
    roots = rounds.pop()
    above = roots.select("tree", "at", F.array().cast(PATH).alias("path"))
    for nodes in reversed(rounds):
        above = _paths(nodes, above)
    return above.drop("n"), roots.select("tree", "node")


def manifest(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Prove every row of ``leaves``, a table with its digest in ``leaf``.

    Rows with the same ``tree`` value, null being one, form a tree in ascending
    order of the columns ``order`` and then of ``leaf``, so rows that repeat are
    leaves of their own.  The trees' roots, by value with null first, are the
    leaves of the last tree.  Adds ``subroot``, ``root`` and ``path``, from which
    ``folded`` recomputes the root.  An empty table gives an empty manifest.
    The new names must be free, as must ``tree``, ``at``, ``node`` and ``n``.
    """
    own, roots = with_paths(numbered(leaves.withColumn("tree", F.col(tree).cast("string")).withColumn("node", F.col("leaf")),
                                     "tree", [*order, "leaf"]))
    tops = numbered(roots.select(F.lit("all").alias("tree"), F.col("tree").alias("value"), "node"), "tree", ["value"])
    above, whole = with_paths(tops)
    ends = stored(above.select(F.col("value").alias("_value"), F.col("node").alias("subroot"), F.col("path").alias("_rest"),
                               whole.select("node").scalar().alias("root")))
    return own.join(ends, own["tree"].eqNullSafe(ends["_value"])).select(
        *leaves.columns, "subroot", "root", F.concat("path", "_rest").alias("path"))
