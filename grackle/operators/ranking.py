"""Selecting the top of a ranking.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition
keeps its own k best rows and only those are merged, so no task ever sorts
the whole vector.  Ties on distinct scores first find the k-th best distinct
score the same way, then filter by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(ranks: DataFrame, k: int = 100, node: str = "node") -> DataFrame:
    """The k highest rows by rank, ties to the smaller name: (position, node, rank)."""
    top = ranks.select(node, "rank").orderBy(F.desc("rank"), F.asc(node)).limit(k)
    w = Window.orderBy(F.desc("rank"), F.asc(node))
    return top.select(F.row_number().over(w).cast("int").alias("position"), node, "rank")


def winning_scores(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The k largest distinct rank values above 0: (rank)."""
    return (
        ranks.filter(F.col("rank") > 0)
        .select("rank")
        .distinct()
        .orderBy(F.desc("rank"))
        .limit(k)
    )


def top_k_with_ties(ranks: DataFrame, k: int = 100, node: str = "node") -> DataFrame:
    """The k highest distinct scores with every tied name: (rank, nodes).

    Names holding exactly the same value are sorted by UTF-8 bytes and
    joined by one space.  The k scores are a bounded broadcast.
    """
    scores = winning_scores(ranks, k)
    tied = ranks.join(F.broadcast(scores), "rank")
    return join_tied_names(tied, node)


def join_tied_names(tied: DataFrame, node: str = "node") -> DataFrame:
    """(rank, nodes): the names of each score sorted by UTF-8 bytes, space-joined.

    Names are first sorted and joined within groups sharing their first
    character, then the groups are joined in the order of that character
    (code point order is UTF-8 byte order), so no task sorts a whole tie
    group at once; only the final string, the required output, is whole.
    """
    lead = F.substring(F.col(node), 1, 1)
    parts = tied.groupBy("rank", lead.alias("lead")).agg(
        F.array_join(F.sort_array(F.collect_list(node)), " ").alias("part")
    )
    ordered = F.sort_array(F.collect_list(F.struct("lead", "part")))
    return parts.groupBy("rank").agg(
        F.array_join(F.transform(ordered, lambda p: p["part"]), " ").alias("nodes")
    )


def attach_names(top: DataFrame, ids: DataFrame) -> DataFrame:
    """Look names up for the winning ids; only the k rows are broadcast."""
    return ids.join(F.broadcast(top), "id").select("id", "node", "rank")


def top_ids(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The k first ids by rank descending, then id ascending: (id, rank)."""
    return ranks.select(F.col("node").alias("id"), "rank").orderBy(F.desc("rank"), F.asc("id")).limit(k)


def named_ties(ranks_by_id: DataFrame, ids: DataFrame, k: int = 100) -> DataFrame:
    """Top distinct scores of an id-keyed ranking, with page names joined.

    Names are attached after the winning scores are chosen and before the
    tied names are joined, so the dictionary is read once, by a join with
    the small set of winning ids.
    """
    scores = winning_scores(ranks_by_id, k)
    winners = ranks_by_id.join(F.broadcast(scores), "rank").select(F.col("node").alias("id"), "rank")
    named = ids.join(winners, "id").select("node", "rank")
    return join_tied_names(named, "node")


def tie_positions(ranks: DataFrame, k: int = 100) -> DataFrame:
    """(node, position) for nodes holding one of the k best distinct scores.

    The position is the 1-based place of the node's score among the k
    distinct scores; the numbering runs over those k rows only.
    """
    scores = winning_scores(ranks, k)
    placed = scores.select("rank", F.row_number().over(Window.orderBy(F.desc("rank"))).cast("int").alias("position"))
    return ranks.join(F.broadcast(placed), "rank").select("node", "position")


def compare_rankings(top_a: DataFrame, ranks_a: DataFrame, ranks_b: DataFrame, k: int = 100) -> DataFrame:
    """Node-by-node comparison of a row top-k (A) with a tie-grouped top-k (B).

    ``top_a`` is (position, node, rank) from :func:`top_k` over ``ranks_a``;
    B is the k best distinct scores of ``ranks_b`` with all tied names.
    Every node found in either gets both full ranks and their relative
    difference (rank_b - rank_a) / rank_a.
    """
    a = top_a.select("node", F.col("position").cast("int").alias("position_a"))
    b = tie_positions(ranks_b, k).select("node", F.col("position").alias("position_b"))
    both = a.join(b, "node", "full_outer")
    ra = ranks_a.select("node", F.col("rank").alias("rank_a"))
    rb = ranks_b.select("node", F.col("rank").alias("rank_b"))
    return (
        both.join(ra, "node", "left")
        .join(rb, "node", "left")
        .select(
            "node",
            "position_a",
            "position_b",
            "rank_a",
            "rank_b",
            ((F.col("rank_b") - F.col("rank_a")) / F.col("rank_a")).alias("rel_diff"),
        )
    )
