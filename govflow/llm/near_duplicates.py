"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

1. Each text becomes the set of its word shingles; texts with equal sets are
   one node from here on, so exact copies cost nothing more.
2. Each set gets a sketch of 256 coordinates.  Hashed rounds place the
   elements in bins, each round filling bins that earlier ones left empty; a
   second series of rounds fills one given bin each, so no coordinate stays
   empty, and two sets agree in a coordinate with about the probability of
   their Jaccard similarity.
3. Coordinates are grouped into 42 bands of 6.  Nodes that agree in a band are
   tied to the smallest node of that bucket, which is linear in the bucket's
   size, and connected components of these ties are clusters.  A pair at the
   threshold of 0.8 shares a cluster with a probability over 0.99999.
4. Inside a cluster full sets are compared exactly.  A large cluster is cut into
   blocks by the size and number of its texts.  Each block is compared in itself
   and with a few representatives of the cluster, which already joins most near
   copies.  After that only texts outside the cluster's largest group are
   compared with the other blocks: two texts of one group need no further link.
5. Connected components of the confirmed links are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import connected_components, grouped, mixed, row_key, shingle_set, stored, with_columns
from govflow.operators.routing import bounded_broadcast

BINS = 256
BANDS, ROWS = 42, 6
BLOCK_CHARS = 1_000_000
BLOCK_TEXTS = 1_500
REPRESENTATIVES = 4
COLUMNS_AT_ONCE = 4096

_SEEDS = mixed(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_WEIGHTS = mixed(np.arange(1000, 1000 + ROWS, dtype=np.uint64)) | np.uint64(1)


def similarity_sketch(elements: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes: ``BINS`` 64-bit values.

    In round i < BINS every element falls into a hashed bin; in round
    BINS + i all fall into bin i.  A bin keeps its smallest value of the first
    round that reached it.
    """
    sketch = np.zeros(BINS, np.uint64)
    empty = np.ones(BINS, bool)
    start, step = 0, max(1, 2600 // len(elements))
    while empty.any():
        rounds = np.arange(start, min(start + step, BINS if start < BINS else 2 * BINS), dtype=np.uint64)
        values = mixed(elements[None, :] ^ _SEEDS[rounds][:, None])
        bins = values & np.uint64(BINS - 1) if start < BINS else (rounds - np.uint64(BINS))[:, None]
        keys = np.sort(((bins << np.uint64(56)) | (rounds[:, None] << np.uint64(47)) | (values >> np.uint64(17))).ravel())
        owner = (keys >> np.uint64(56)).astype(np.intp)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        first = first[empty[owner[first]]]
        sketch[owner[first]], empty[owner[first]] = keys[first], False
        start = int(rounds[-1]) + 1
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band."""
    rows = sketch[: BANDS * ROWS].reshape(BANDS, ROWS)
    return mixed((mixed(rows) * _WEIGHTS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def node_of(elements: np.ndarray) -> int:
    """64-bit digest of a set."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def linked(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest index it is linked with, directly or through others here.

    Sets count as linked from ``percent`` of their union in common.  If two
    blocks are given, only pairs across them are compared.
    """
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.cumsum(times > 1) - 1  # elements of one set only can't be in common
    row, column = row[times[column] > 1], shared[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[high - 1]) - start + 1)), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    links = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    if blocks.min() != blocks.max():
        links &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(links, True)
    label = np.arange(len(sets), dtype=np.int32)
    while True:
        lower = np.where(links, label[None, :], np.int32(len(sets))).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _sketched(documents: DataFrame, shingle: int) -> DataFrame:
    """Per row its key, id, length, set size, node and bands; no text."""
    @F.pandas_udf("n long, node long, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            elements = shingle_set(text, shingle)
            rows.append((len(elements), node_of(elements), band_keys(similarity_sketch(elements))) if len(elements) else (0, None, None))
        return pd.DataFrame(rows, columns=["n", "node", "bands"]).astype({"node": "Int64"})

    return documents.select(row_key().alias("row"), "doc_id", F.length("text").alias("chars"), sketch("text").alias("s")) \
        .select("row", "doc_id", "chars", "s.*")


def _confirmed(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` inside each piece of work; ``texts`` has task, block, node, text."""
    def compare(batches):
        for group in grouped(batches, "task"):
            nodes = group["node"].to_numpy()
            sets = [shingle_set(text, shingle) for text in group["text"]]
            label = linked(sets, group["block"].to_numpy(), percent)
            found = np.flatnonzero(label != np.arange(len(label)))
            if len(found):
                yield pd.DataFrame({"a": nodes[found], "b": nodes[label[found]]})

    dealt = texts.repartition("task").sortWithinPartitions("task")
    return dealt.mapInPandas(compare, "a long, b long")


def _n_blocks() -> Column:
    """Into how many blocks the nodes of a group are cut."""
    return F.ceil(F.greatest(F.sum("chars") / BLOCK_CHARS, F.count("*") / BLOCK_TEXTS, F.lit(1))).cast("int")


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks).cast("int")


def _blocks_with_representatives(placed: DataFrame) -> DataFrame:
    """Work on each block by itself; ``placed`` has root, node, row and n_blocks."""
    own = placed.withColumn("block", _block(F.col("n_blocks")))
    chosen = own.where("n_blocks > 1").groupBy("root", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(REPRESENTATIVES))) \
        .agg(F.min_by(F.struct("node", "row", "block", "n_blocks"), "node").alias("r")).select("root", "r.*")
    guests = chosen.withColumn("host", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).where("host <> block")
    together = own.select("root", "node", "row", "block").union(guests.select("root", "node", "row", "host"))
    return together.select("row", "node", F.lit(0).alias("block"), F.xxhash64("root", "block").alias("task"))


def _blocks_between_groups(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Work on pairs of blocks of which one lies outside its cluster's largest group so far.

    Blocks outside it have the first numbers; those inside it meet only them.
    """
    member = placed.where("n_blocks > 1").select("root", "node", "row", "chars").join(
        groups.withColumnRenamed("root", "found"), "node", "left").withColumn("group", F.coalesce("found", "node"))
    largest = member.groupBy("root", "group").count().groupBy("root").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    sided = member.join(largest, "root").withColumn("inside", F.col("group") == F.col("largest"))
    cut = sided.groupBy("root", "inside").agg(_n_blocks().alias("n")).groupBy("root").agg(
        F.max(F.when(~F.col("inside"), F.col("n"))).alias("n_out"), F.max(F.when(F.col("inside"), F.col("n"))).alias("n_in")).where("n_out > 0")
    inside = F.col("inside")
    return (sided.join(cut, "root")
            .withColumn("block", F.when(inside, F.col("n_out") + _block(F.col("n_in"))).otherwise(_block(F.col("n_out"))))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("n_out")).otherwise(F.col("n_out") + F.col("n_in")) - 1)))
            .select("row", "node", "block", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task")))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have ``percent`` of their union in common.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept`` (true for exactly one row of each group).  Texts without words,
    null ones included, have no shingles and no links: they are kept.  A text
    with fewer words than a shingle is one shingle.  Rows without an id take
    part; ``component_id`` is null only where no row of the group has an id.
    Of rows that repeat the group's smallest id, all are alike ``kept`` in
    this table; ``one_per_group`` keeps one of them.
    """
    rows = stored(_sketched(documents, shingle))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.min("row").alias("row"), F.max("chars").alias("chars")))
    bands = rows.where("node is not null").select("row", "node", "bands") \
        .join(nodes.select("row", "node"), ["row", "node"], "left_semi").dropDuplicates(["node"]) \
        .select("node", F.explode("bands").alias("bucket"))
    hubs = bands.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    ties = bands.join(hubs, "bucket").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(ties)

    placed = clusters.join(nodes, "node")
    placed = stored(placed.join(placed.groupBy("root").agg(_n_blocks().alias("n_blocks")), "root"))
    # Most texts are like no other: only those in a cluster are moved to be compared.
    clustered = bounded_broadcast(placed.select("row").distinct())
    texts = documents.select(row_key().alias("row"), "text").join(clustered, "row", "left_semi").dropDuplicates(["row"])

    def confirmed(work: DataFrame) -> DataFrame:
        return _confirmed(texts.join(work, "row").select("task", "block", "node", "text"), shingle, percent)

    links = stored(confirmed(_blocks_with_representatives(placed)))
    groups = connected_components(links)
    if not placed.where("n_blocks > 1").isEmpty():
        groups = connected_components(links.union(confirmed(_blocks_between_groups(placed, groups))))

    member = nodes.join(groups, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    least = member.groupBy("root").agg(F.min("id").alias("component_id"))
    named = member.join(least, "root").select(F.col("node").alias("_node"), F.col("root").alias("_group"), F.col("component_id").alias("_id"))
    found = rows.select(F.col("row").alias("_row"), F.col("n").alias("_n"), F.col("node").alias("_node")) \
        .dropDuplicates(["_row"]).join(named, "_node", "left")
    joined = with_columns(documents, _row=row_key()).join(found, "_row")
    single = F.col("_node").isNull()
    component = F.when(single, F.col("doc_id")).otherwise(F.col("_id"))
    return with_columns(joined, n_shingles=F.col("_n"), component_id=component,
                        kept=single | F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_row", "_n", "_node", "_id")


def one_per_group(marked: DataFrame) -> DataFrame:
    """The rows to keep: one of each group, and every row without words."""
    kept = marked.where("kept")
    return kept.where("_group is not null").dropDuplicates(["_group"]).union(kept.where("_group is null")).drop("_group")
