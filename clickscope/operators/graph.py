"""Markov-chain computations on edge tables: absorption probabilities and PageRank.

Edges are rows ``(*keys, src, dst, weight)``; ``keys`` let one job solve many
independent graphs at once (for example one per removed channel).  Both
results solve an equation of the form ``x = base + A x`` with entries that are
nowhere negative.

Most nodes of a large graph have few links, such as pages that one visit
opened.  Such a node's equation is put into those of its neighbours, which
leaves their values as they are, until few nodes are left or the rest is too
densely linked.  That rest is iterated, and the other values follow from it.

Each step is one join of the links with the current vector and one
aggregation, so the work stays distributed however many nodes there are.
Several steps run as one Spark job, whose result is checkpointed to the
cluster's checkpoint folder: plans stay small, and a lost executor recomputes
at most those steps.  From ``base`` on, no entry ever falls, so the rise of
the vector's total bounds every entry's change; iteration stops when a whole
job raises the total by less than ``tol``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.plans.outputs import ensure_checkpoint_dir

#: Graphs of up to so many nodes are iterated as they are.
FEW_NODES = 10_000


def _normalised(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    e = edges.groupBy(*keys, "src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out = e.groupBy(*keys, "src").agg(F.sum("w").alias("out_w"))
    return e.join(out, [*keys, "src"]).select(*keys, "src", "dst", (F.col("w") / F.col("out_w")).alias("p"))


def _nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.select(*keys, F.col("src").alias("node")).unionByName(edges.select(*keys, F.col("dst").alias("node"))).distinct()


def _substitutable(links: DataFrame, base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, node)`` of nodes without links among each other whose substitution doesn't add links."""
    ends = links.select(*keys, F.col("giver").alias("node"), F.lit(1).alias("gives"), F.lit(0).alias("takes"))
    ends = ends.unionByName(links.select(*keys, F.col("taker").alias("node"), F.lit(0).alias("gives"), F.lit(1).alias("takes")))
    ends = ends.unionByName(base.select(*keys, "node", F.lit(0).alias("gives"), F.lit(0).alias("takes")))
    degrees = ends.groupBy(*keys, "node").agg(F.sum("gives").alias("gives"), F.sum("takes").alias("takes"))
    # Of two linked nodes, the one with fewer links goes first; a hash decides between equals.
    order = F.struct((F.col("gives") + F.col("takes")).alias("links"), F.xxhash64("node").alias("hash"))
    slim = degrees.where("gives * takes <= gives + takes").select(*keys, "node", order.alias("order")).checkpoint()
    pairs = links.select(*keys, "giver", "taker")
    for side in ("giver", "taker"):
        pairs = pairs.join(slim.withColumnsRenamed({"node": side, "order": f"{side}_order"}), [*keys, side])
    later = F.when(F.col("giver_order") > F.col("taker_order"), F.col("giver")).otherwise(F.col("taker"))
    return slim.join(pairs.select(*keys, later.alias("node")).distinct(), [*keys, "node"], "left_anti").select(*keys, "node")


def _substitute(links: DataFrame, base: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Links and base of the nodes that are left, then those of the nodes whose equations went into theirs."""
    gone = _substitutable(links, base, keys).withColumn("gone", F.lit(True)).checkpoint()
    for side in ("giver", "taker"):
        links = links.join(gone.withColumnsRenamed({"node": side, "gone": f"{side}_gone"}), [*keys, side], "left")
    links = links.checkpoint()
    base = base.join(gone, [*keys, "node"], "left").checkpoint()
    gone_links = links.where("giver_gone").select(*keys, "giver", "taker", "p")
    gone_base = base.where("gone").select(*keys, "node", "base")
    stay = links.where("giver_gone is null")
    through = stay.where("taker_gone").select(*keys, "giver", F.col("taker").alias("node"), F.col("p").alias("first"))
    detours = through.join(gone_links.withColumnRenamed("giver", "node"), [*keys, "node"]).select(*keys, "giver", "taker", (F.col("first") * F.col("p")).alias("p"))
    added = through.join(gone_base, [*keys, "node"]).select(*keys, F.col("giver").alias("node"), (F.col("first") * F.col("base")).alias("base"))
    new_links = stay.where("taker_gone is null").select(*keys, "giver", "taker", "p").unionByName(detours)
    new_base = base.where("gone is null").select(*keys, "node", "base").unionByName(added)
    return (
        new_links.groupBy(*keys, "giver", "taker").agg(F.sum("p").alias("p")).checkpoint(),
        new_base.groupBy(*keys, "node").agg(F.sum("base").alias("base")).checkpoint(),
        gone_links,
        gone_base,
    )


def _step(links: DataFrame, base: DataFrame, x: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``base(giver) + sum(p * x(taker))`` for every node of ``base``."""
    taken = links.join(x.withColumnRenamed("node", "taker"), [*keys, "taker"])
    moved = taken.select(*keys, F.col("giver").alias("node"), (F.col("p") * F.col("x")).alias("x"))
    return base.select(*keys, "node", F.col("base").alias("x")).unionByName(moved).groupBy(*keys, "node").agg(F.sum("x").alias("x"))


def _least_solution(
    links: DataFrame, base: DataFrame, keys: Sequence[str], tol: float, steps_per_job: int, max_iter: int, few_nodes: int
) -> DataFrame:
    """Least ``x`` with ``x(giver) = base(giver) + sum(p * x(taker))``, as ``(*keys, node, x)``.

    ``links`` has ``(*keys, giver, taker, p)`` and ``base`` has ``(*keys, node, base)`` for every node.
    """
    links, base, substituted = links.checkpoint(), base.checkpoint(), []
    nodes = base.count()
    while nodes > few_nodes:
        links, base, gone_links, gone_base = _substitute(links, base, keys)
        substituted.append((gone_links, gone_base))
        before, nodes = nodes, base.count()
        if nodes > before / 2:  # what is left is densely linked
            break
    x = _iterated(links, base, keys, tol, steps_per_job, max_iter)
    for gone_links, gone_base in reversed(substituted):
        x = x.unionByName(_step(gone_links, gone_base, x, keys)).checkpoint()
    return x


def _iterated(links: DataFrame, base: DataFrame, keys: Sequence[str], tol: float, steps_per_job: int, max_iter: int) -> DataFrame:
    # The links are laid out on the key each step joins them on, so only the (small)
    # vector moves between tasks.
    links = links.repartition(*keys, "taker").checkpoint()
    x = base.select(*keys, "node", F.col("base").alias("x"))
    total = x.agg(F.sum("x")).first()[0]
    if total is None:  # no nodes
        return x
    for done in range(0, max_iter, steps_per_job):
        for _ in range(min(steps_per_job, max_iter - done)):
            x = _step(links, base, x, keys)
        x = x.checkpoint()
        new_total = x.agg(F.sum("x")).first()[0]
        if new_total - total < tol:
            return x
        total = new_total
    raise RuntimeError(f"the chain's values still change after {max_iter} iterations")


def absorption_probability(
    edges: DataFrame,
    target: str | bytes,
    keys: Sequence[str] = (),
    tol: float = 1e-12,
    steps_per_job: int = 4,
    max_iter: int = 100_000,
    few_nodes: int = FEW_NODES,
) -> DataFrame:
    """Chance of reaching ``target`` before any other absorbing node, from every node.

    Nodes without out-edges absorb; ``target`` absorbs with value 1 whatever
    its edges.  A node's chance is the mean of its successors' chances, and
    the least solution of that is the absorption probability.  Returns
    ``(*keys, node, x)``, without rows if there are no edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = _normalised(edges.where(F.col("src") != target), keys).withColumnsRenamed({"src": "giver", "dst": "taker"})
    base = _nodes(edges, keys).withColumn("base", F.when(F.col("node") == target, 1.0).otherwise(0.0))
    return _least_solution(links, base, keys, tol, steps_per_job, max_iter, few_nodes)


def page_rank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-12,
    steps_per_job: int = 4,
    max_iter: int = 100_000,
    few_nodes: int = FEW_NODES,
) -> DataFrame:
    """Stationary distribution of: follow an out-edge (by weight) with chance ``damping``, else jump uniformly.

    Nodes without out-edges always jump.  ``nodes`` (a ``node`` column) adds
    nodes that have no edges at all.  Returns ``(node, x)`` with ``x``
    summing to 1.

    Jumps reach all nodes alike, so the ranks are in proportion to the
    solution with one fixed inflow for every node, whatever share of the jumps
    comes from nodes without out-edges.  Scaling that solution to a total of 1
    gives the ranks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    every = _nodes(edges, [])
    if nodes is not None:
        every = every.unionByName(nodes.select("node")).distinct()
    every = every.checkpoint()
    links = _normalised(edges, []).select(F.col("dst").alias("giver"), F.col("src").alias("taker"), (F.lit(damping) * F.col("p")).alias("p"))
    base = every.withColumn("base", F.lit(1.0 / max(1, every.count())))
    x = _least_solution(links, base, [], tol, steps_per_job, max_iter, few_nodes)
    return x.crossJoin(x.agg(F.sum("x").alias("total"))).select("node", (F.col("x") / F.col("total")).alias("x"))
