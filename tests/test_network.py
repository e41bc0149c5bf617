"""Tests for the graph algorithms against pure-Python reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from handover.network import practices, queries
from handover.network.communities import detect_communities
from handover.network.contraction import connected_components, add_group_id_and_size
from tests.builders import make_dataframe, transfers, values
from tests.comparison import fetch_sorted_rows

EDGES_SCHEMA = "source string, target string, weight long"
PRACTICE_PAIRS_QUERY = """SELECT sending_practice_ods_code, requesting_practice_ods_code,
    status IS NOT DISTINCT FROM 'Technical failure'
FROM transfers
WHERE sending_practice_ods_code IS NOT NULL AND requesting_practice_ods_code IS NOT NULL"""


def edges(spark, pairs):
    return make_dataframe(
        spark, [{"source": a, "target": b, "weight": 1} for a, b in pairs], EDGES_SCHEMA
    )


def load_flows(data_dir):
    rows = fetch_sorted_rows(PRACTICE_PAIRS_QUERY, data_dir)
    return [(sender, requester) for sender, requester, _ in rows if sender != requester]


def reference_page_rank(flows):
    out_degree, in_degree = (Counter(side) for side in zip(*flows))
    nodes = sorted({*out_degree, *in_degree})
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(rank[n] for n in nodes if not out_degree[n]) / len(nodes)
        )
        for sender, requester in flows:
            contributions[requester] += rank[sender] / out_degree[sender]
        rank = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return [
        (n, out_degree[n], in_degree[n], pytest.approx(rank[n], rel=1e-11))
        for n in nodes
    ]


def compute_modularity(flows, community_by_node):
    internal_edge_count = sum(
        community_by_node[a] == community_by_node[b] for a, b in flows
    )
    volumes = Counter(community_by_node[node] for flow in flows for node in flow)
    return internal_edge_count / len(flows) - sum(
        (v / (2 * len(flows))) ** 2 for v in volumes.values()
    )


def test_flow_rank_matches_reference_on_sample_data(spark, medium_data):
    ranks = values(queries.practice_flow_rank(spark, medium_data))
    assert ranks == reference_page_rank(load_flows(medium_data))


def test_flow_rank_handles_dangling_nodes_source_nodes_and_edge_cases(spark):
    flows = [
        ("a", "b"),
        ("a", "b"),
        ("a", ""),
        ("b", "end"),
        ("", "b"),
        ("start", "a"),
        ("x", "y"),
    ]
    ignored_flows = [("a", "a"), ("alone", "alone"), (None, "b"), ("b", None)]
    rows = [
        {"sending_practice_ods_code": sender, "requesting_practice_ods_code": requester}
        for sender, requester in flows + ignored_flows
    ]
    assert values(
        practices.compute_flow_rank(transfers(spark, *rows))
    ) == reference_page_rank(flows)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_failure_side_attribution_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [
        ((sender, "sending"), (requester, "requesting"), failed)
        for sender, requester, failed in fetch_sorted_rows(
            PRACTICE_PAIRS_QUERY, data_dir
        )
    ]
    transfer_counts = Counter(party for row in rows for party in row[:2])
    failure_counts = Counter(party for row in rows for party in row[:2] if row[2])
    failure_rate = sum(row[2] for row in rows) / len(rows)
    factors = dict.fromkeys(transfer_counts, 1.0)
    for side in [0, 1] * 10:
        exposure = Counter()
        for row in rows:
            exposure[row[side]] += factors[row[1 - side]]
        factors |= {
            party: (failure_counts[party] + 1) / (1 + failure_rate * total)
            for party, total in exposure.items()
        }

    assert values(queries.failure_side_attribution(spark, data_dir)) == [
        (
            *party,
            transfer_counts[party],
            failure_counts[party],
            pytest.approx(factors[party], rel=1e-11),
        )
        for party in sorted(transfer_counts)
    ]


def test_fault_factors_equal_one_without_failures(spark):
    factors_df = practices.estimate_fault_factors(
        transfers(spark, {}, {}), iterations=2
    )
    assert values(factors_df, "fault_factor") == [(1.0,), (1.0,)]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = [f"c{i:03}" for i in Random(1).sample(range(600), 600)]
    pairs = [*zip(chain, chain[1:]), *(("hub", f"s{i}") for i in range(300)), ("", "z")]
    components_df = add_group_id_and_size(connected_components(edges(spark, pairs)))
    assert Counter(values(components_df, "first_node", "size")) == {
        ("", 2): 2,
        ("c000", 600): 600,
        ("hub", 301): 301,
    }


def test_community_detection_finds_cliques_regardless_of_partitioning(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges_df = edges(spark, [*pairs, ("a0", "b0"), ("b1", "c1"), ("x0", "x1")])
    expected = sorted((node, f"{node[0]}0") for node in [*sum(cliques, []), "x0", "x1"])
    for input_df in (edges_df, edges_df.repartition(5)):
        assert (
            values(
                add_group_id_and_size(detect_communities(input_df)),
                "node",
                "first_node",
            )
            == expected
        )


def test_community_modularity_is_comparable_to_location_baseline(spark, medium_data):
    flows = load_flows(medium_data)
    rows = values(queries.practice_exchange_communities(spark, medium_data))
    assert {row[0]: row[1] for row in rows} == Counter(
        node for flow in flows for node in flow
    )
    location_by_node, community_by_node = (
        {row[0]: row[index] for row in rows} for index in (2, 3)
    )
    assert (
        compute_modularity(flows, community_by_node)
        >= 0.95 * compute_modularity(flows, location_by_node)
        > 0
    )
    assert all(
        community_by_node[community_id] == community_id <= node
        for node, community_id in community_by_node.items()
    )
