"""PageRank by power iteration, with ranks checkpointed to shared storage every few iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.session import cached, get_min_chunk_rows, get_shuffle_partitions
from footfall.storage import ScratchTable, materialise

_STEPS_PER_PASS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning `node` and `rank` with ranks that sum to 1.

    `edges` has the columns `node`, `target` and a positive `weight`. With probability `damping` the random
    walk follows an edge, chosen by weight. Otherwise, and from dangling nodes, it teleports to a random
    node. Iteration stops once the L1 change in ranks over one pass is below `tolerance`.

    Edges are partitioned once and joined to each iteration's ranks without being reshuffled. A hub with
    too many edges for one task is salted into several parts, and its rank is replicated to each.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, got {damping}")
    edge_table = materialise(edges.select("node", "target", "weight"), "edges")
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    edges_per_part = max(
        get_min_chunk_rows(edges.sparkSession), edge_table.row_count // num_partitions
    )
    nodes = _checkpoint_ranks(_init_nodes(edge_table.rows, damping, edges_per_part))
    if not nodes.row_count:
        return nodes.rows.select("node", "rank")
    join_keys = ["node", "part"] if nodes.measures["has_hubs"] else ["node"]
    with cached(
        _build_transitions(edge_table.rows, nodes.rows, damping).repartition(
            num_partitions, *join_keys
        )
    ) as transitions:
        state = _checkpoint_ranks(_run_power_iterations(transitions, join_keys, nodes))
        while state.measures["change"] >= tolerance:
            next_state = _checkpoint_ranks(
                _run_power_iterations(transitions, join_keys, state)
            )
            state.discard()
            state = next_state
    edge_table.discard()
    nodes.discard()
    return state.rows.select(
        "node", (F.col("rank") / state.measures["mass"]).alias("rank")
    )


def _init_nodes(edges: DataFrame, damping: float, edges_per_part: int) -> DataFrame:
    """Return each node with its out-weight, number of parts, teleport probability and a uniform initial rank."""
    endpoints = edges.select("node", "weight").union(
        edges.select("target", F.lit(None))
    )
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        (floor_div(F.count("weight"), edges_per_part + 1) + 1).alias("parts"),
        F.when(F.count("weight") > 0, 1 - damping).otherwise(1.0).alias("jump_chance"),
        F.lit(1.0).alias("rank"),
        F.lit(1.0).alias("earlier_rank"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the `share` of each `node`'s rank that goes to each `target`, with the edge's salt in `part`.

    Every node also gets a zero-weight self-loop. This keeps nodes without incoming edges in each
    iteration's result, and carries the node's number of `parts`.
    """
    transitions = edges.join(nodes, "node").select(
        "node",
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        "target",
        (F.col("weight") / F.col("out_weight") * damping).alias("share"),
        F.lit(None).alias("parts"),
    )
    return transitions.union(
        nodes.select("node", F.lit(0), "node", F.lit(0.0), "parts")
    )


def _run_power_iterations(
    transitions: DataFrame, join_keys: list[str], state: ScratchTable
) -> DataFrame:
    """Normalise the ranks to sum to 1 and run one pass of iterations, holding the teleport term constant."""
    total_rank = state.measures["mass"]
    teleport_rank = state.measures["jumping"] / total_rank / state.row_count
    previous_ranks = state.rows.select(
        "node",
        "parts",
        "jump_chance",
        (F.col("rank") / total_rank).alias("earlier_rank"),
    )
    ranks = previous_ranks.select("node", "parts", F.col("earlier_rank").alias("rank"))
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    aggregations = (F.sum(F.col("rank") * F.col("share")) + teleport_rank).alias(
        "rank"
    ), F.max("parts").alias("parts")
    for _ in range(_STEPS_PER_PASS):
        replicated = (
            ranks.select("node", salt, "rank")
            if "part" in join_keys
            else ranks.drop("parts")
        )
        ranks = (
            transitions.join(replicated.hint("shuffle_hash"), join_keys)
            .groupBy(F.col("target").alias("node"))
            .agg(*aggregations)
        )
    return previous_ranks.join(ranks.drop("parts"), "node")


def _checkpoint_ranks(ranks: DataFrame) -> ScratchTable:
    return materialise(
        ranks,
        "ranks",
        has_hubs=F.max("parts") > 1,
        mass=F.sum("rank"),
        jumping=F.sum(F.col("rank") * F.col("jump_chance")),
        change=F.sum(F.abs(F.col("rank") - F.col("earlier_rank"))),
    )
