"""PageRank over a link graph, as a loop of DataFrame rounds.

With N nodes, jump probability ``alpha`` and D the rank held by dangling
nodes (no out-links)::

    r0(v)  = 1/N
    r'(v)  = alpha/N + (1 - alpha) * (sum over u->v of r(u)/outdeg(u) + D/N)

Physical plan of one round
--------------------------
* The weighted links are stored once, as a table bucketed on ``(src, salt)``.
  A source has one salt for each ``links_per_key`` of its links, and its rank
  row is repeated for each salt.  So no source, however large, lands in a
  single task, and the links are never shuffled again: each round shuffles
  only the N-row rank vector to them, or broadcasts it where Spark finds its
  size in bytes below ``spark.sql.autoBroadcastJoinThreshold``.
* Contributions are summed per target with partial (map-side)
  aggregation, so hub targets are pre-aggregated before the shuffle.
* The new ranks come from a left join of the previous rank table (all
  nodes) with the sums, so nodes without in-links keep the jump and
  dangling terms.
* Each round is checkpointed to the shared checkpoint folder, which cuts
  the lineage (the plan does not grow) and survives executor loss.  The
  round's scalars (dangling mass, total, L1 change) are one small aggregate
  job on the checkpointed table; only those scalars reach the driver.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from grackle.session import cut_lineage, scratch_folder

ALPHA = 0.15
ITERATIONS = 10
LAGGED_ITERATIONS = 11
# Dangling shares are truncated to multiples of 1e-15 in the lagged variant.
LAG_SCALE = 1e15

# Links that share one key; a source with more is spread over several keys.
LINKS_PER_KEY = 100_000

# Columns in one stored block of the matrix.  The ranks of a block's columns
# travel with each of its rows, so blocks are narrow.
BLOCK_COLUMNS = 256


@dataclass
class RoundStats:
    """Scalars of one completed update."""

    round: int
    l1_change: float
    rank_sum: float
    dangling_mass: float
    lagged_delta: float


@dataclass
class PageRankResult:
    ranks: DataFrame  # node, rank, is_dangling
    rounds: int
    n: int
    trace: list[RoundStats] = field(default_factory=list)


def node_table(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, outdeg, is_dangling) for every node of ``nodes``."""
    counts = edges.groupBy("src").agg(F.count("*").alias("outdeg"))
    return nodes.join(counts, nodes["node"] == counts["src"], "left").select(
        "node",
        F.coalesce(F.col("outdeg"), F.lit(0)).cast("long").alias("outdeg"),
        F.col("outdeg").isNull().alias("is_dangling"),
    )


def _salts(links: F.Column, links_per_key: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(links / F.lit(links_per_key))).cast("int")


@dataclass
class StoredLinks:
    """Links or matrix blocks, stored once for every round and bucketed on their join key."""

    df: DataFrame
    table_name: str

    def release(self) -> None:
        self.df.sparkSession.sql(f"DROP TABLE IF EXISTS {self.table_name}")


def _store(df: DataFrame, keys: list[str], buckets: int | None) -> StoredLinks:
    """Write ``df`` bucketed on ``keys``, one file for each bucket.

    By default there are as many buckets as shuffle partitions, so that a
    round's join takes the buckets as they are.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"grackle_links_{uuid.uuid4().hex[:12]}"
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    writer.option("path", scratch_folder(spark, "links")).saveAsTable(name)
    return StoredLinks(spark.table(name), name)


def prepare_links(
    edges: DataFrame,
    table: DataFrame,
    *,
    weight: str = "divide",
    links_per_key: int = LINKS_PER_KEY,
    partitions: int | None = None,
) -> StoredLinks:
    """Links (src, salt, dst, share) with the source's share, stored once.

    ``weight='divide'`` keeps the out-degree and divides the rank by it;
    ``weight='multiply'`` keeps w = 1/outdeg (or the edges' own ``w``) and
    multiplies (matrix form).
    """
    deg = table.select(F.col("node").alias("src"), "outdeg")
    if weight == "divide":
        share = F.col("outdeg").cast("double")
    elif "w" in edges.columns:
        share = F.col("w")
    else:
        share = F.lit(1.0) / F.col("outdeg")
    keyed = edges.join(deg, "src").select(
        "src",
        F.pmod(F.xxhash64("dst"), _salts(F.col("outdeg"), links_per_key)).cast("int").alias("salt"),
        "dst",
        share.alias("share"),
    )
    return _store(keyed, ["src", "salt"], partitions)


def _initial(table: DataFrame, n: int, links_per_key: int) -> DataFrame:
    return table.select(
        "node",
        F.lit(1.0 / n).alias("rank"),
        F.lit(None).cast("double").alias("prev_rank"),
        "is_dangling",
        _salts(F.col("outdeg"), links_per_key).alias("nsalt"),
    )


def _stat_columns(n: int) -> list:
    return [
        F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("l1"),
        F.sum("rank").alias("total"),
        F.sum(F.when(F.col("is_dangling"), F.col("rank"))).alias("dangling"),
        F.sum(
            F.when(
                F.col("is_dangling"), F.floor(F.col("rank") / F.lit(float(n)) * F.lit(LAG_SCALE))
            )
        ).alias("lag_units"),
    ]


def _materialize(ranks: DataFrame, n: int) -> tuple[DataFrame, tuple[float, float, float, float]]:
    """Checkpoint one round's ranks and read its scalars in the same job.

    The scalars (L1 movement, total, dangling mass, truncated dangling
    share) are observed metrics of the checkpoint job, so a round costs one
    job, and only four numbers reach the driver.
    """
    obs = Observation()
    saved = cut_lineage(ranks.observe(obs, *_stat_columns(n)))
    row = obs.get
    l1 = float(row.get("l1") or 0.0)
    total = float(row.get("total") or 0.0)
    dangling = float(row.get("dangling") or 0.0)
    lagged = float(row.get("lag_units") or 0) / LAG_SCALE
    return saved, (l1, total, dangling, lagged)


def _update(
    ranks: DataFrame,
    links: StoredLinks,
    n: int,
    alpha: float,
    spread: float,
    weight: str,
) -> DataFrame:
    """One round: r' = alpha/N + (1-alpha) * (inflow + spread).

    ``ranks`` must hold every node.
    """
    keyed = ranks.select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"),
        F.col("rank").alias("src_rank"),
    )
    joined = links.df.join(keyed, ["src", "salt"])
    if weight == "divide":
        contribution = F.col("src_rank") / F.col("share")
    else:
        contribution = F.col("share") * F.col("src_rank")
    # Every node also sends itself a zero contribution carrying its own
    # attributes, so one grouped aggregate (one shuffle, pre-aggregated per
    # task) yields the new rank of every node, with or without in-links.
    contributions = joined.select(
        F.col("dst").alias("node"),
        contribution.alias("c"),
        F.lit(None).cast("double").alias("prev"),
        F.lit(None).cast("boolean").alias("dangling"),
        F.lit(None).cast("int").alias("salts"),
    )
    own = ranks.select(
        "node",
        F.lit(0.0).alias("c"),
        F.col("rank").alias("prev"),
        F.col("is_dangling").alias("dangling"),
        F.col("nsalt").alias("salts"),
    )
    summed = contributions.unionByName(own).groupBy("node").agg(
        F.sum("c").alias("inflow"),
        F.max("prev").alias("prev_rank"),
        F.max("dangling").alias("is_dangling"),
        F.max("salts").alias("nsalt"),
    )
    return summed.select(
        "node",
        (F.lit(alpha / n) + F.lit(1.0 - alpha) * (F.col("inflow") + F.lit(spread))).alias("rank"),
        "prev_rank",
        "is_dangling",
        "nsalt",
    )


def run_pagerank(
    table: DataFrame,
    links: StoredLinks,
    *,
    alpha: float = ALPHA,
    iterations: int | None = ITERATIONS,
    lagged: bool = False,
    weight: str = "divide",
    start: DataFrame | None = None,
    start_round: int = 0,
    start_delta: float = 0.0,
    until: Callable[[RoundStats, int], bool] | None = None,
    on_round: Callable[[int, DataFrame, RoundStats], None] | None = None,
    links_per_key: int = LINKS_PER_KEY,
    n: int | None = None,
) -> PageRankResult:
    """Iterate the update from uniform ranks (or from ``start``).

    ``table`` is (node, outdeg, is_dangling); ``links`` comes from
    :func:`prepare_links` with the same ``links_per_key``.  With ``lagged=True`` the dangling term of round
    t+1 is the truncated dangling share measured on round t-1's ranks
    (0 for the first round), as in the lagged variant.  ``until`` stops the
    loop early when it returns True for a round's stats.
    """
    if n is None:
        n = table.count()
    if n == 0:
        empty = table.select("node", F.lit(0.0).alias("rank"), "is_dangling").limit(0)
        return PageRankResult(empty, 0, 0)
    if start is None:
        first = _initial(table, n, links_per_key)
    else:
        first = (
            start.select("node", "rank")
            .join(table.select("node", "outdeg", "is_dangling"), "node")
            .select(
                "node",
                F.col("rank"),
                F.lit(None).cast("double").alias("prev_rank"),
                "is_dangling",
                _salts(F.col("outdeg"), links_per_key).alias("nsalt"),
            )
        )
    ranks, (_, _, dangling, lag_now) = _materialize(first, n)
    lag_prev = start_delta
    trace: list[RoundStats] = []
    t = start_round
    limit = iterations if iterations is not None else sufficient_rounds(n, alpha)
    while t < limit:
        if lagged:
            spread = lag_prev
        else:
            spread = dangling / n
        used = dangling
        new, (l1, total, dangling, lag_next) = _materialize(
            _update(ranks, links, n, alpha, spread, weight), n
        )
        t += 1
        stats = RoundStats(t, l1, total, used, lag_now)
        trace.append(stats)
        lag_prev, lag_now = lag_now, lag_next
        ranks = new
        if on_round is not None:
            on_round(t, ranks.select("node", "rank", "is_dangling"), stats)
        if until is not None and until(stats, n):
            break
    return PageRankResult(ranks.select("node", "rank", "is_dangling"), t, n, trace)


def sufficient_rounds(n: int, alpha: float = ALPHA, tolerance: float = 1e-6) -> int:
    """Updates after which every rank is within ``tolerance`` relative of the fixed point.

    The total error after t updates is at most 2 * (1 - alpha)**t, and no
    rank is below alpha/n.
    """
    return math.ceil(math.log(tolerance * alpha / (2 * n)) / math.log(1 - alpha))


def converged(tolerance: float = 1e-6, alpha: float = ALPHA) -> Callable[[RoundStats, int], bool]:
    """Stop rule: every rank is within ``tolerance`` relative of the fixed point.

    The update is an L1 contraction with factor (1 - alpha), so the L1
    distance to the fixed point is at most l1_change * (1-alpha)/alpha, and
    no rank is below alpha/N.
    """

    def rule(stats: RoundStats, n: int) -> bool:
        bound = stats.l1_change * (1.0 - alpha) / alpha
        return bound <= tolerance * alpha / n

    return rule


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: the summed rank of dangling nodes, 0.0 when there are none."""
    return ranks.agg(
        F.coalesce(F.sum(F.when(F.col("is_dangling"), F.col("rank"))), F.lit(0.0)).alias("mass")
    )


def initial_ranks(table: DataFrame, n: int) -> DataFrame:
    """(node, rank=1/N, is_dangling); no rows for an empty graph."""
    if n == 0:
        return table.select("node", F.lit(0.0).alias("rank"), "is_dangling").limit(0)
    return table.select("node", F.lit(1.0 / n).alias("rank"), "is_dangling")


def inlink_contributions(edges: DataFrame, table: DataFrame, ranks: DataFrame) -> DataFrame:
    """(node, inflow): sum over in-links u->node of rank(u)/outdeg(u)."""
    src = table.select(F.col("node").alias("src"), "outdeg").join(
        ranks.select(F.col("node").alias("src"), "rank"), "src"
    )
    return (
        edges.join(src, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("rank") / F.col("outdeg")).alias("inflow"))
    )


def pagerank_step(
    edges: DataFrame, table: DataFrame, ranks: DataFrame, n: int, alpha: float = ALPHA
) -> DataFrame:
    """One update of ``ranks`` as a plain plan: (node, rank)."""
    d = float(dangling_mass(ranks).first()["mass"])
    inflow = inlink_contributions(edges, table, ranks)
    return (
        ranks.select("node")
        .join(inflow, "node", "left")
        .select(
            "node",
            (
                F.lit(alpha / n)
                + F.lit(1.0 - alpha) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(d / n))
            ).alias("rank"),
        )
    )


def column_parts(table: DataFrame, links_per_key: int = LINKS_PER_KEY) -> DataFrame:
    """(columns, parts): over how many keys the cells of each block of columns are spread."""
    columns = F.floor((F.col("node") - 1) / BLOCK_COLUMNS).alias("columns")
    return table.groupBy(columns).agg(_salts(F.sum("outdeg"), links_per_key).alias("parts"))


def store_rows(cells: DataFrame, parts: DataFrame, partitions: int | None = None) -> StoredLinks:
    """Matrix rows cut into blocks of columns: (columns, part, i, cells of (at, w)).

    ``at`` is the column's place in its block.  A block has at most
    BLOCK_COLUMNS cells, however many links its row has.
    """
    keyed = cells.select(
        "i", F.floor((F.col("j") - 1) / BLOCK_COLUMNS).alias("columns"), ((F.col("j") - 1) % BLOCK_COLUMNS).cast("int").alias("at"), "w"
    ).join(parts, "columns")
    part = F.pmod(F.xxhash64("i"), F.col("parts")).cast("int").alias("part")
    blocks = keyed.groupBy("columns", part, "i").agg(F.collect_list(F.struct("at", "w")).alias("cells"))
    return _store(blocks, ["columns", "part"], partitions)


def rows_inflow(rows: StoredLinks, parts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Product of the stored rows with the rank vector: (i, inflow).

    The vector is cut into the same blocks of columns and sent to the rows,
    which stay where they are.
    """
    columns = F.floor((F.col("node") - 1) / BLOCK_COLUMNS).alias("columns")
    vector = ranks.groupBy(columns).agg(F.sort_array(F.collect_list(F.struct("node", "rank")))["rank"].alias("ranks"))
    vector = vector.join(parts, "columns").select(
        "columns", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "ranks"
    )
    product = F.aggregate("cells", F.lit(0.0), lambda total, cell: total + cell["w"] * F.get("ranks", cell["at"]))
    products = rows.df.join(vector, ["columns", "part"]).select("i", product.alias("product"))
    return products.groupBy("i").agg(F.sum("product").alias("inflow"))


def pagerank_matrix_rows(
    rows: StoredLinks,
    parts: DataFrame,
    table: DataFrame,
    *,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> PageRankResult:
    """PageRank by id from the rows of :func:`store_rows`.

    ``table`` is (node=id, outdeg, is_dangling) with ids from 1 to N.  Each
    round multiplies the rows with the vector, then applies the update.
    """
    n = table.count()
    if n == 0:
        empty = table.select("node", F.lit(0.0).alias("rank"), "is_dangling").limit(0)
        return PageRankResult(empty, 0, 0)
    dangling_sum = F.sum(F.when(F.col("is_dangling"), F.col("rank"))).alias("dangling")

    def save(df: DataFrame) -> tuple[DataFrame, float]:
        obs = Observation()
        saved = cut_lineage(df.observe(obs, dangling_sum))
        return saved, float(obs.get.get("dangling") or 0.0)

    ranks, dangling = save(table.select("node", F.lit(1.0 / n).alias("rank"), "is_dangling"))
    for _ in range(iterations):
        inflow = rows_inflow(rows, parts, ranks)
        new = ranks.join(inflow, ranks["node"] == inflow["i"], "left").select(
            "node",
            (
                F.lit(alpha / n)
                + F.lit(1.0 - alpha) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
            "is_dangling",
        )
        ranks, dangling = save(new)
    return PageRankResult(ranks, iterations, n)
