"""Pages that are linked together: the Jaccard similarity of the sets of pages that link to them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grackle.operators.graph import in_degrees
from grackle.session import cut_lineage

#: Links of one page that meet all its others in one task (about).
BLOCK = 512

#: Pairs of links that one group compares, and links that it can meet (about).
GROUP_PAIRS = 128_000_000
GROUP_LINKS = 32_000_000


def shared_sources(links: DataFrame, block: int = BLOCK, best: int | None = None) -> DataFrame:
    """(a, b, shared) for every two ids a < b with a common src in ``links`` (src, id).

    With ``best``, each id a has rows only for the ``best`` ids b most similar
    to it, larger or smaller, ties by id; ``links`` then holds every link of
    its ids and their ``indegree``.

    The ids are dealt to blocks.  A block gets all links of the pages that link
    to its ids and counts there what each id shares with others, so pairs are
    never shuffled, and those of a page with very many links are made in
    several tasks.
    """
    spark = links.sparkSession
    sizes = links.groupBy("src").agg(F.count("*").alias("n"))
    total, longest, pairs = sizes.agg(F.sum("n"), F.max("n"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    parts = math.ceil((total or 1) / GROUP_LINKS)
    blocks = max(math.ceil((pairs or 1) / parts / GROUP_PAIRS), math.ceil((longest or 1) / block), 2 * spark.sparkContext.defaultParallelism)

    # An id and its in-links travel as one number, ordered by id.
    width = 1 + (links.agg(F.max("indegree")).first()[0] or 0) if best else 1
    target = F.col("id") * width + (F.col("indegree") if best else 0)
    dealt = F.xxhash64("id")
    own = links.groupBy("src", F.pmod(dealt, F.lit(blocks)).alias("block")).agg(F.collect_list(target).alias("own"))
    others = links.groupBy("src", F.pmod(dealt, F.lit(parts)).alias("part")).agg(F.collect_list(target).alias("others"))
    groups = own.join(others, "src").select("block", "part", "own", "others").repartition(blocks * parts, "block", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = pa.Table.from_batches(batches)
        mine, theirs = (pages.column(name).combine_chunks() for name in ("own", "others"))
        ends, theirs = theirs.offsets.to_numpy(), theirs.values.to_numpy()
        page = np.repeat(np.arange(len(mine)), np.diff(mine.offsets.to_numpy()))
        mine = mine.values.to_numpy()
        order = np.argsort(mine, kind="stable")
        mine, page = mine[order], page[order]
        firsts = np.flatnonzero(np.diff(mine, prepend=-1))
        found, rows = [], 0
        for first, last in zip(firsts, [*firsts[1:], len(mine)]):
            a = mine[first]
            lists = [theirs[start:end] for start, end in zip(ends[page[first:last]], ends[page[first:last] + 1])]
            b, shared = np.unique(np.concatenate(lists), return_counts=True)
            chosen = np.flatnonzero(b != a if best else b > a)
            if best and len(chosen) > best:
                similarity = shared[chosen] / (a % width + b[chosen] % width - shared[chosen])
                near = np.flatnonzero(similarity >= np.partition(similarity, -best)[-best])
                chosen = chosen[near[np.argsort(-similarity[near], kind="stable")[:best]]]
            found.append((np.full(len(chosen), a // width), b[chosen] // width, shared[chosen]))
            rows += len(chosen)
            if rows > 100_000 or last == len(mine):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "shared"])
                found, rows = [], 0

    return groups.groupBy("block", "part").applyInArrow(compare, "a long, b long, shared long")


def related_pages(edges: DataFrame, ids: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(node, position, related, shared, similarity): for each node the k nodes most often linked beside it.

    ``ids`` numbers the nodes in the order of their names, which breaks ties.

    Targets with a single in-link are alike to all others of the same page,
    and in a page with thousands of links they are most.  Only the first
    k + 1 of each page can be among anyone's best k, so only these are
    paired; the best of the rest are the first k.
    """
    targets = cut_lineage(in_degrees(edges).join(ids, "node").select("node", "id", "indegree"))
    links = cut_lineage(edges.join(targets.withColumnRenamed("node", "dst"), "dst").select("src", "id", "indegree"))
    single = links.where("indegree = 1")
    first = single.groupBy("src").agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("first"))
    single = single.join(first, "src").withColumn("paired", F.array_contains("first", F.col("id")))

    paired = cut_lineage(links.where("indegree > 1").union(single.where("paired").select("src", "id", "indegree")))
    both = cut_lineage(shared_sources(paired, block, best=k))
    sizes = targets.select("id", "indegree")
    both = both.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    similar = both.withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    best = similar.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)

    rest = single.where("not paired").select(F.col("id").alias("a"), F.posexplode(F.slice("first", 1, k)).alias("place", "b"))
    rest = rest.select("a", (F.col("place") + 1).alias("position"), "b", F.lit(1).cast("long").alias("shared"), F.lit(1.0).alias("similarity"))
    found = best.select("a", "position", "b", "shared", "similarity").union(rest)
    return found.join(ids.toDF("node", "a"), "a").join(ids.toDF("related", "b"), "b").select(
        "node", "position", "related", "shared", "similarity"
    )
