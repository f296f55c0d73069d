"""Tests comparing the graph algorithms with single-machine implementations on hand-built graphs and shop data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.operators.graph import (
    bipartite_core,
    find_connected_components,
    find_nearest_sources,
)
from footfall.operators.page_rank import page_rank
from footfall.queries import ads, logins, pages
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

MEMBERSHIPS_SCHEMA = "member bigint, group string"


def search(memberships: list[tuple], sources: list[int]) -> list[tuple]:
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    visited = {source: (0, source) for source in sources}
    while True:
        candidates = defaultdict(list)
        for members in groups.values():
            for member in members - visited.keys():
                candidates[member] += [
                    (visited[neighbor][0] + 1, visited[neighbor][1])
                    for neighbor in members & visited.keys()
                ]
        frontier = {member: min(paths) for member, paths in candidates.items() if paths}
        if not frontier:
            return [(member, *path) for member, path in visited.items()]
        visited.update(frontier)


def compute_k_core(edges: list[tuple], min_degree: int) -> list[tuple]:
    left_degrees = Counter(edge[0] for edge in edges)
    right_degrees = Counter(edge[1] for edge in edges)
    remaining_edges = [
        edge
        for edge in edges
        if left_degrees[edge[0]] >= min_degree and right_degrees[edge[1]] >= min_degree
    ]
    return (
        remaining_edges
        if remaining_edges == edges
        else compute_k_core(remaining_edges, min_degree)
    )


def solve_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_connected_components_of_long_chain_clique_and_singleton(spark):
    chain = [
        (member + offset, f"link {member}")
        for member in range(-5, 295)
        for offset in (0, 1)
    ]
    clique = [(member, "office") for member in range(1000, 3000)] * 2
    components_df = find_connected_components(
        create_df(
            spark, MEMBERSHIPS_SCHEMA, [*chain, *clique, (500, "home"), (500, "away")]
        )
    )
    expected_chain = [(member, -5, 301) for member in range(-5, 296)]
    expected_clique = [(member, 1000, 2000) for member in range(1000, 3000)]
    assert_same_rows(
        collect_sorted_rows(components_df),
        [*expected_chain, *expected_clique, (500, 500, 1)],
    )


def test_nearest_sources_in_chain_and_random_graph(spark):
    rng = random.Random(2)
    random_graph = [
        (rng.randrange(60), f"address {rng.randrange(50)}") for _ in range(90)
    ]
    chain = [
        (member + offset, f"link {member}")
        for member in range(100, 126)
        for offset in (0, 1)
    ]
    sources = [3, 3, 17, 40, 100, 126, 999]
    sources_df = create_df(spark, "member bigint", [(source,) for source in sources])
    nearest_df = find_nearest_sources(
        create_df(spark, MEMBERSHIPS_SCHEMA, random_graph + chain), sources_df
    )
    assert_same_rows(
        collect_sorted_rows(nearest_df), search(random_graph + chain, sources)
    )


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core = [(user, ad) for user in range(2) for ad in range(2)]
    chain = [(node + offset, node + 1) for node in range(1, 6) for offset in (0, 1)]
    schema = "user bigint, ad bigint"
    assert (
        collect_sorted_rows(
            bipartite_core(create_df(spark, schema, core + chain), ("user", "ad"), 2)
        )
        == core
    )
    assert (
        collect_sorted_rows(
            bipartite_core(create_df(spark, schema, chain), ("user", "ad"), 2)
        )
        == []
    )


def test_page_rank_with_spider_trap_dangling_node_and_skewed_hub(spark, tiny_pieces):
    edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("hub", "a", 1),
        ("hub", "dead end", 9),
        ("entry", "hub", 2),
    ]
    edges += [("hub", f"leaf {number}", number) for number in range(1, 20)]
    ranks_df = page_rank(
        create_df(spark, "node string, target string, weight bigint", edges)
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        solve_pagerank(edges), abs=1e-9
    )


def test_blacklist_proximity(spark, data_dir):
    successful_logins_sql = "FROM login_events WHERE login_state = 'success' AND user_id IS NOT NULL AND ip <> ''"
    memberships = fetch_sql_rows(
        data_dir, f"SELECT user_id, ip {successful_logins_sql}"
    )
    blacklisted = [row[0] for row in fetch_sql_rows(data_dir, ads.CLICK_BLACKLIST_SQL)]
    assert_same_rows(
        collect_sorted_rows(logins.blacklist_proximity(spark, data_dir)),
        search(memberships, blacklisted),
    )


def test_click_farm_core(spark, data_dir):
    click_counts = fetch_sql_rows(
        data_dir,
        "SELECT user_id, ad_id, count(*) FROM ad_clicks GROUP BY ALL HAVING count(*) >= 3",
    )
    expected = compute_k_core([edge for edge in click_counts if None not in edge], 3)
    assert expected
    assert_same_rows(
        collect_sorted_rows(ads.click_farm_core(spark, data_dir)), expected
    )


def test_page_importance(spark, data_dir):
    transitions = [
        row[:3] for row in fetch_sql_rows(data_dir, pages.PAGE_TRANSITIONS_SQL)
    ]
    assert dict(
        collect_sorted_rows(pages.page_importance(spark, data_dir))
    ) == pytest.approx(solve_pagerank(transitions), rel=1e-7)
