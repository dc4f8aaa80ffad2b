"""Graph algorithms implemented as iterative joins.

``nodes`` has the column ``node``; ``edges`` has ``source`` and ``target``. Materializing to shared
storage truncates lineage between iterations, so losing an executor costs at most one iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.skew import (
    PIECE_ROWS,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
    replicate_for_salts,
    with_salt,
)
from tillstream.scratch import cached, materialize, make_materializer, create_workspace
from tillstream.storage import OwnedFolder

# Number of power iterations between extrapolations.
_STEPS = 8

# Each task pre-aggregates its edges by target, so larger tasks reduce shuffle volume.
_LINKS_PER_TASK = 2_000_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's PageRank ``score`` over edges with a ``weight`` column.

    The L1 error is below ``tolerance``. Scores are proportional to the solution of
    ``x = 1 + damping * (sum of incoming contributions)``, so dangling nodes need no special
    handling. Every few iterations, reduced rank extrapolation combines the iterates to cancel
    their slowest-decaying errors, which takes several times fewer passes over the edges than
    power iteration alone.

    Scores stay on the executors. Only a few sums are collected for each extrapolation.
    """
    with (
        create_workspace(nodes.sparkSession, "page-rank") as scratch,
        _prepare_power_step(
            _transition_weights(nodes, edges, damping), scratch
        ) as power_step,
    ):
        estimate = nodes.select("node", F.lit(1 / (1 - damping)).alias("x"))
        previous_residual, extrapolating = float("inf"), True
        while True:
            iterates = materialize(_run_power_iterations(estimate, power_step), scratch)
            total, residual, weights = _assess_convergence(iterates)
            if 2 * residual * damping / (1 - damping) <= tolerance * total:
                score = F.try_divide(F.col(f"x{_STEPS}"), F.lit(total))
                return materialize(iterates.select("node", score.alias("score")))
            # Power iteration always converges, so fall back to it if extrapolation stalls.
            extrapolating &= residual < damping * previous_residual
            previous_residual = residual
            extrapolated = sum(
                F.col(f"x{step + 1}") * weight for step, weight in enumerate(weights)
            )
            next_x = extrapolated if extrapolating else F.col(f"x{_STEPS}")
            estimate = iterates.select("node", next_x.alias("x"))


def _transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition weight (``share``) and add a self-loop per node.

    The self-loops have a null ``share`` and keep unlinked nodes in the iteration.
    """
    outgoing_stats = materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("total"), F.count("*").alias("degree")
        )
    )
    transitions = join_lookup(edges, outgoing_stats, ["source"], load="degree").select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


@contextmanager
def _prepare_power_step(
    flows: DataFrame, scratch: OwnedFolder
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the edges in ``flows`` and yield a function that runs one power iteration on ``x``.

    The edges are partitioned and sorted by source once, with hot keys salted. Scores are always
    shuffled to them, however small, since a broadcast would collect them on every iteration.
    """
    edges = materialize(flows, scratch)
    join_keys = ["source", "_salt"]
    hot_keys = materialize(
        find_hot_keys(edges.groupBy("source").count(), ["source"]), scratch
    )
    num_edges = edges.count()
    num_cores = flows.sparkSession.sparkContext.defaultParallelism
    num_waves = 1 + num_edges // (num_cores * _LINKS_PER_TASK)
    num_partitions = min(num_waves * num_cores, 1 + num_edges // PIECE_ROWS)
    salted_edges = (
        with_salt(edges, hot_keys)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(join_keys)
    )
    materializer = make_materializer(scratch, num_partitions)

    def power_step(estimate: DataFrame) -> DataFrame:
        scores = replicate_for_salts(
            estimate.withColumnRenamed("node", "source"), hot_keys
        )
        return materializer(
            salted_edges.join(scores.hint("merge"), join_keys)
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("1 + coalesce(sum(share * x), 0) AS x"))
        )

    with cached(salted_edges):
        # Populate the cache: Spark only knows its partitioning and ordering once it is computed.
        salted_edges.count()
        yield power_step


def _run_power_iterations(
    estimate: DataFrame, power_step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each node's initial estimate as ``x0`` and its iterates as ``x1``, ``x2``, etc."""
    stacked = estimate.withColumn("step", F.lit(0))
    for step in range(_STEPS):
        estimate = power_step(estimate)
        stacked = stacked.unionByName(estimate.withColumn("step", F.lit(step + 1)))
    pivot_exprs = (
        f"max(x) FILTER (WHERE step = {step}) AS x{step}" for step in range(_STEPS + 1)
    )
    return stacked.groupBy("node").agg(*map(F.expr, pivot_exprs))


def _assess_convergence(iterates: DataFrame) -> tuple[float, float, list[float]]:
    """Return the last iterate's sum, its L1 residual and the residual-minimizing weights."""
    deltas = [f"(x{step + 1} - x{step})" for step in range(_STEPS)]
    upper_indices = np.triu_indices(_STEPS)
    terms = [f"x{_STEPS}", f"abs({deltas[-1]})"]
    terms += [
        f"{deltas[row]} * {deltas[column]}" for row, column in zip(*upper_indices)
    ]
    sums = iterates.selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms))
    total, residual, *dot_products = sums.first()
    gram = np.zeros((_STEPS, _STEPS))
    gram[upper_indices] = gram.T[upper_indices] = dot_products
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return total, residual, []
    # Scaling and a small ridge term keep the system solvable when the deltas are nearly collinear.
    scaled_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS)
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return total, residual, (weights / weights.sum()).tolist()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by the component's smallest node id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so even a long path
    converges in few iterations. The number of edges never grows.
    """
    can_broadcast = fits_broadcast(
        nodes.select("node", F.col("node").alias("smallest"))
    )
    with create_workspace(nodes.sparkSession, "components") as scratch:
        pairs = materialize(
            edges.filter(F.col("source") != F.col("target")).select(
                F.greatest("source", "target").alias("node"),
                F.least("source", "target").alias("other"),
            ),
            scratch,
        )
        materializer = make_materializer(scratch, pairs.count() // PIECE_ROWS)

        def with_min_neighbour(pairs: DataFrame, endpoint: str) -> DataFrame:
            """Add the ``smallest`` lower-id neighbour of each edge's given endpoint."""
            min_neighbours = pairs.groupBy(F.col("node").alias(endpoint)).agg(
                F.min("other").alias("smallest")
            )
            if can_broadcast:
                return pairs.join(F.broadcast(min_neighbours), endpoint, "left")
            return join_lookup(pairs, materializer(min_neighbours), [endpoint], "left")

        while not _is_star_forest(pairs):
            pairs = _large_star(with_min_neighbour(pairs, "other"))
            pairs = materializer(_small_star(with_min_neighbour(pairs, "node")))
        component = F.coalesce("other", "node").alias("component")
        return materialize(nodes.join(pairs, "node", "left").select("node", component))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the smallest node in its neighbourhood."""
    return pairs.select(
        "node", F.coalesce("smallest", "other").alias("other")
    ).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the smallest of them."""
    leaf = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return pairs.select(leaf.alias("node"), F.col("smallest").alias("other")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree one."""
    symmetric_edges = pairs.union(pairs.select("other", "node"))
    degrees = symmetric_edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("other") < F.col("node")).alias("is_leaf"),
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
