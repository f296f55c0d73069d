"""Iterative graph algorithms implemented with joins.

Each iteration is materialised to shared storage, which truncates the lineage and limits the cost of
a lost executor to one iteration. Members of the same group are never joined pairwise: values
propagate from members to groups and back, which is linear in the size of the group.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import look_up
from footfall.storage import ScratchTable, materialise

# Compact an edge table once this fraction of it is stale. Each iteration then reads little more than
# the active edges, and all compactions together cost a constant number of full scans.
_STALE_FRACTION = 0.25


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Find the connected components of members linked directly or transitively by shared groups.

    Takes rows of `member` and `group`. Returns each `member` with its `component`, identified by
    the smallest member in it, and the component's `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Every node is merged into the neighbour with the smallest hash, which
    shrinks any graph, including long chains, by a constant factor per iteration.
    """
    pairs = materialise(
        memberships.select("member", "group").distinct(), "memberships"
    ).rows
    representatives = pairs.groupBy("group").agg(F.min("member").alias("b"))
    edges = materialise(
        _normalize_edges(
            look_up(pairs.withColumnRenamed("member", "a"), representatives, ["group"])
        ),
        "links",
    )
    mappings = []
    while edges.row_count:
        mapping = materialise(
            _find_min_hash_neighbours(edges.rows, seed=len(mappings)), "moves"
        ).rows
        mappings.append(mapping)
        contracted = materialise(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges.rows, "a", mapping), "b", mapping)
            ),
            "links",
        )
        edges.discard()
        edges = contracted
    edges.discard()

    # Later mappings are smaller, so compose them in reverse order.
    labels = pairs.select("member", F.col("member").alias("label")).distinct()
    if mappings:
        composed = mappings.pop()
        while mappings:
            composed = _relabel_nodes(mappings.pop(), "target", composed)
        labels = materialise(_relabel_nodes(labels, "label", composed), "labels").rows
    components = labels.groupBy("label").agg(
        F.min("member").alias("component"), F.count("*").alias("size")
    )
    return look_up(labels, components, ["label"]).select("member", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with `a` < `b`, dropping self-loops."""
    without_loops = edges.filter(F.col("a") != F.col("b"))
    return without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` in `edges` to the `target` with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(F.min_by("target", "hash").alias("target"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its target in `mapping`, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("target").alias("_moved")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, treating members of the same group as adjacent.

    Returns each reachable `member`, its `hops` from the nearest source, and the smallest `source` at
    that distance. Each source maps to itself at zero hops, even if it belongs to no group.
    """
    pairs = memberships.select("member", "group").distinct()
    shared_groups = pairs.groupBy("group").count().filter(F.col("count") > 1)
    edges = materialise(
        look_up(pairs, shared_groups, ["group"], "left_semi"), "memberships"
    )
    source_layer = sources.select(
        "member", F.lit(0).alias("hops"), F.col("member").alias("source")
    ).distinct()
    layers = [materialise(source_layer, "layer")]
    stale_count = 0
    while layers[-1].row_count:
        frontier_groups = (
            edges.rows.join(layers[-1].rows, "member")
            .groupBy("group")
            .agg(F.min("source").alias("source"))
        )
        candidates = look_up(edges.rows, frontier_groups, ["group"])
        # Edges are undirected, so any neighbour that was already visited is in one of the last two layers.
        recently_visited = reduce(
            DataFrame.union, [layer.rows.select("member") for layer in layers[-2:]]
        )
        reached = candidates.groupBy("member").agg(
            F.min("source").alias("source"), F.count("*").alias("offers")
        )
        layer = reached.join(recently_visited, "member", "left_anti").withColumn(
            "hops", F.lit(len(layers))
        )
        layers.append(materialise(layer, "layer", offers=F.sum("offers")))
        stale_count += layers[-1].measures["offers"] or 0
        if layers[-1].row_count and stale_count >= _STALE_FRACTION * edges.row_count:
            # Groups with a member in an earlier layer are fully visited, so their edges can be pruned.
            expanded = _read_layers(layers[:-1], source_layer).select("member")
            visited_groups = (
                edges.rows.join(expanded, "member", "left_semi")
                .select("group")
                .distinct()
            )
            edges = _replace_table(
                edges, look_up(edges.rows, visited_groups, ["group"], "left_anti")
            )
            stale_count = 0
    edges.discard()
    return _read_layers(layers, source_layer)


def _read_layers(layers: list[ScratchTable], template_df: DataFrame) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(
        *[layer.folder.path for layer in layers]
    )


def _replace_table(table: ScratchTable, df: DataFrame) -> ScratchTable:
    """Materialise `df`, then discard the `table` it was derived from."""
    replacement = materialise(df, "remaining")
    table.discard()
    return replacement


def bipartite_core(
    edges: DataFrame, node_cols: tuple[str, str], min_degree: int
) -> DataFrame:
    """Return the k-core of a bipartite graph: the largest subset of `edges` where every node has `min_degree` or more.

    Nodes below `min_degree` are pruned until none remain. Each iteration selects only the edges of the pruned
    nodes and decrements their neighbours' degrees. Both `node_cols` must have the same type.
    """
    is_low_degree = F.col("degree") < min_degree

    def get_degree_deltas(df: DataFrame, side: int, delta: int) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"),
            F.col(node_cols[side]).alias("node"),
            F.lit(delta).alias("degree"),
        )

    def sum_degrees(*deltas: DataFrame) -> ScratchTable:
        by_node = reduce(DataFrame.union, deltas).groupBy("side", "node")
        # Previously pruned nodes have only negative deltas, so this filter keeps them from reappearing.
        totals = by_node.agg(
            F.sum("degree").alias("degree"), F.max("degree").alias("had")
        ).filter(F.col("had") > 0)
        return materialise(
            totals.drop("had"),
            "degrees",
            weak=F.count_if(is_low_degree),
            ties=F.sum("degree") / 2,
        )

    def get_incident_edges(df: DataFrame, nodes: DataFrame, side: int) -> DataFrame:
        node_ids = nodes.filter(F.col("side") == side).select(
            F.col("node").alias(node_cols[side])
        )
        return df.join(node_ids, node_cols[side], "left_semi").select(edges.columns)

    def get_active_edges() -> DataFrame:
        return get_incident_edges(
            get_incident_edges(edge_table.rows, degrees.rows, 0), degrees.rows, 1
        )

    edge_table = materialise(edges, "ties")
    degrees = sum_degrees(
        get_degree_deltas(edge_table.rows, 0, 1),
        get_degree_deltas(edge_table.rows, 1, 1),
    )
    while degrees.measures["weak"]:
        decrements = [
            get_degree_deltas(
                get_incident_edges(
                    edge_table.rows, degrees.rows.filter(is_low_degree), side
                ),
                1 - side,
                -1,
            )
            for side in (0, 1)
        ]
        previous_degrees, degrees = degrees, sum_degrees(
            degrees.rows.filter(~is_low_degree), *decrements
        )
        previous_degrees.discard()
        if (degrees.measures["ties"] or 0) <= (
            1 - _STALE_FRACTION
        ) * edge_table.row_count:
            edge_table = _replace_table(edge_table, get_active_edges())
    return get_active_edges()
