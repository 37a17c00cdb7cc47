"""Exact similarity join of documents on their word n-grams, by prefix filtering.

Two sets that have 80 % of their union in common share an element among the
first fifth of each, whatever the order, as long as it is the same everywhere.
With rare n-grams first, most texts have only n-grams of their own there and
are never compared.

1. Each text becomes the set of its n-grams; texts with equal sets are one
   node.  N-grams whose hash is in the lowest third come first, rarest first; the
   others follow in order of their hash.  A prefix hardly ever reaches them, so
   only a third of all n-grams has to be counted.
2. Nodes that share a prefix n-gram are tied to the smallest of them, and
   connected ties form clusters: no pair to be found leaves its cluster.
3. Inside a cluster, nodes are joined on prefix n-grams.  Pairs must pass the
   length, positional and suffix filters and are then verified once on their
   full sets.  Nodes already connected need no comparison.
4. A large cluster is cut into blocks that share a few members, so most of its
   nodes are connected after each was compared within one block.  Only nodes
   that share a prefix n-gram with a node not connected to them are then
   compared across blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govflow.llm.common import connected_components, grouped, row_key, shingle_set, stored, with_columns
from govflow.operators.routing import bounded_broadcast

BLOCK_NODES = 2_000
BLOCK_SHINGLES = 500_000
SHARED_MEMBERS = 8
RANGES = 128
_RANKED = np.uint64((1 << 64) // 3)


def prefix_length(size: int, percent: int) -> int:
    """Elements of which a set of ``size`` must share one with any set it is linked with."""
    return size - -(-size * percent // 100) + 1


class Nodes:
    """Sets of one piece of work with their prefixes, found and linked in order of size."""

    def __init__(self, sets: list[np.ndarray], keys: list[np.ndarray], places: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.size = np.array([len(s) for s in sets])
        #: Elements by range of hash, which bounds what two sets can't have in common.
        self.spread = np.array([np.bincount((s >> np.uint64(57)).astype(np.intp), minlength=RANGES) for s in sets], np.int32)
        self.order = np.argsort(self.size, kind="stable")
        rank = np.empty(len(sets), np.intp)
        rank[self.order] = np.arange(len(sets))
        node = np.repeat(np.arange(len(sets)), [len(k) for k in keys])
        key, place = np.concatenate(keys), np.concatenate(places)
        _, key, times = np.unique(key, return_inverse=True, return_counts=True)
        shared = times[key] > 1
        node, key, place = node[shared], key[shared], place[shared]
        listed = np.lexsort((rank[node], key))
        #: Holders of each shared n-gram, smallest sets first, and its place in them.
        self.holder, self.place = node[listed], place[listed]
        begins = np.searchsorted(key[listed], key)
        own = np.empty(len(listed), np.intp)
        own[listed] = np.arange(len(listed))
        #: For each node, in order of place: where an n-gram's holders begin, and where the node is among them, if not first.
        self.lists = [[] for _ in sets]
        later = np.lexsort((place, node))
        later = later[own[later] > begins[later]]
        for x, first, last in zip(node[later].tolist(), begins[later].tolist(), own[later].tolist()):
            self.lists[x].append((first, last))

    def candidates(self, x: int, first: int, own: int, open_to: np.ndarray) -> np.ndarray:
        """Smaller holders of an n-gram of ``x`` that may be linked with it; ``open_to`` marks those not yet met."""
        y, place = self.holder[first:own], self.place[first:own]
        new = open_to[y]
        if not new.any():  # so it is for most n-grams: like texts share many, and are compared at the first
            return y[:0]
        y, place = y[new], place[new]
        open_to[y] = False
        least = -(-self.percent * (self.size[x] + self.size[y]) // (100 + self.percent))  # in common, to be linked
        length = 100 * self.size[y] >= self.percent * self.size[x]
        position = np.minimum(self.size[x] - self.place[own], self.size[y] - place) >= least
        y, least = y[length & position], least[length & position]
        apart = np.abs(self.spread[x] - self.spread[y]).sum(axis=1)
        return y[apart <= self.size[x] + self.size[y] - 2 * least]

    def linked(self, x: int, y: int) -> bool:
        common = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
        return 100 * common >= self.percent * (int(self.size[x] + self.size[y]) - common)

    def links(self, group: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect nodes of different groups; if there are two blocks, only those across them."""
        group, found = group.copy(), []
        across = block.min() != block.max()
        for x in self.order:
            open_to = group != group[x]
            if across:
                open_to &= block != block[x]
            for first, own in self.lists[x]:
                for y in self.candidates(x, first, own, open_to):
                    if group[y] != group[x] and self.linked(x, y):
                        found.append((x, y))
                        joined = group == group[y]
                        group[joined] = group[x]
                        open_to &= ~joined
        return found


def _sets(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per row its set's size and digest, the n-grams to be ranked, and what else its prefix may need."""
    @F.pandas_udf("n long, node long, ranked array<long>, others array<long>")
    def split(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            elements = shingle_set(text, shingle)
            if not len(elements):
                rows.append((0, None, None, None))
                continue
            cut = int(np.searchsorted(elements, _RANKED))
            rows.append((len(elements), xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63), elements[:cut].view(np.int64),
                         elements[cut: max(cut, prefix_length(len(elements), percent))].view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "node", "ranked", "others"]).astype({"node": "Int64"})

    return documents.select(F.monotonically_increasing_id().alias("at"), row_key().alias("row"), "doc_id", split("text").alias("s")) \
        .select("at", "row", "doc_id", "s.*")


def _prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """Per node the prefix n-grams that other nodes hold too (``keys``), and their places in its set."""
    times = F.count("key").over(Window.partitionBy("key"))  # one shuffle of all n-grams, where counting and joining back would take two
    held = nodes.select("at", F.explode("ranked").alias("key")).withColumn("times", times).where("times > 1")
    found = held.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("times", "key"))).alias("listed"))
    own = nodes.select("at", "node", "n", "row", F.size("ranked").alias("n_ranked"), "others").join(found, "at", "left") \
        .withColumn("listed", F.coalesce("listed", F.array().cast("array<struct<times: long, key: long>>")))
    alone = F.col("n_ranked") - F.size("listed")  # n-grams of no other node come before all others
    length = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    listed = F.slice("listed", F.lit(1), F.greatest(length - alone, F.lit(0)))
    return own.select(
        "node", "n", "row", F.concat(F.transform(listed, lambda x: x["key"]), "others").alias("keys"),
        F.concat(F.transform(listed, lambda _, i: alone + i), F.transform("others", lambda _, i: F.col("n_ranked") + i)).alias("places"),
    ).where(F.size("keys") > 0)


def _blocks(count: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(count / BLOCK_NODES), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _links(documents: DataFrame, work: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` found in each task of ``work``, which has task, block, group, node, row, keys, places."""
    def compare(batches):
        for part in grouped(batches, "task"):
            nodes = Nodes([shingle_set(text, shingle) for text in part["text"]], part["keys"].tolist(), part["places"].tolist(), percent)
            found = nodes.links(pd.factorize(part["group"])[0], part["block"].to_numpy())
            if found:
                node = part["node"].to_numpy()
                yield pd.DataFrame(node[np.array(found)], columns=["a", "b"])

    work = stored(work)
    texts = documents.select(row_key().alias("row"), "text").join(bounded_broadcast(work.select("row").distinct()), "row", "left_semi")
    # Moved to their task first: rows that repeat one another are then dropped without a second shuffle.
    texts = texts.join(work, "row").repartition("task").dropDuplicates(["task", "node"])
    return texts.sortWithinPartitions("task").mapInPandas(compare, "a long, b long")


def similarity_join(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of ``shingle``-word runs have ``percent`` of their union in common.

    Adds ``n_shingles`` and ``component_id``, the smallest id that links lead
    to.  No link is missed.  Texts without words, null ones included, have no
    links and keep their own id; a text with fewer words than a run is one run.
    Rows that repeat an id or a text all stay.  ``component_id`` is null only
    where no connected row has an id.  An empty table stays empty, and input
    columns named like the new ones give way to them.
    """
    rows = stored(_sets(documents, shingle, percent))
    firsts = stored(rows.where("node is not null").groupBy("node").agg(F.min("at").alias("at"), F.min("doc_id").alias("id")))
    nodes = stored(_prefixes(rows.join(bounded_broadcast(firsts.select("at")), "at", "left_semi"), percent))

    held = nodes.select("node", F.explode("keys").alias("key"))
    hubs = held.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    clusters = connected_components(held.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    placed = stored(clusters.join(nodes, "node"))
    sizes = placed.groupBy("root").agg(F.count("node").alias("members"), _blocks(F.count("node"), F.sum("n")).alias("n_blocks"))
    chosen = F.pmod(F.xxhash64("node", F.lit("shared")), F.col("members")) < SHARED_MEMBERS
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    first = placed.join(sizes, "root").withColumn("part", F.explode(F.when(
        chosen, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array(block))))
    links = stored(_links(documents, first.select(
        F.xxhash64("root", "part").alias("task"), F.lit(0).alias("block"), F.col("node").alias("group"), "node", "row", "keys", "places"),
        shingle, percent))

    # Across blocks: nodes that share an n-gram with one they are not connected to.
    joined = connected_components(links).select("node", F.col("root").alias("group"))
    cut = placed.join(sizes.where("n_blocks > 1").select("root"), "root").join(joined, "node", "left") \
        .withColumn("group", F.coalesce("group", "node"))
    cut = stored(cut)
    keys = cut.select("node", "group", F.explode("keys").alias("key"))
    apart = keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("key")
    left = stored(cut.join(keys.join(apart, "key", "left_semi").select("node").distinct(), "node", "left_semi"))
    sizes = left.groupBy("root").agg(_blocks(F.count("node"), F.sum("n")).alias("n_blocks"))
    second = left.join(sizes, "root").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    more = _links(documents, second.select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "block", "group", "node", "row",
        "keys", "places"), shingle, percent)
    groups = connected_components(links.union(more))

    member = firsts.join(groups, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    least = member.groupBy("root").agg(F.min("id").alias("least"))
    named = member.join(least, "root").select(F.col("node").alias("_node"), F.col("least").alias("_least"))
    found = rows.select(F.col("row").alias("_row"), F.col("n").alias("_n"), F.col("node").alias("_node")) \
        .dropDuplicates(["_row"]).join(named, "_node", "left")
    out = with_columns(documents, _row=row_key()).join(found, "_row")
    return with_columns(out, n_shingles=F.col("_n"), component_id=F.when(F.col("_node").isNull(), F.col("doc_id")).otherwise(
        F.col("_least"))).drop("_row", "_n", "_node", "_least")
