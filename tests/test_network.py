"""Tests for the co-inventor graph algorithms, using a brute-force reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from patentloom.operators import joins, network, teams
from patentloom.queries import collaboration
from patentloom.sources.store import read_raw_table
from tests.compare import assert_rows_equal, collect_rows
from tests.settings import using_settings
from tests.tables import create_df
from tests.traffic import measure_shuffle_bytes


class BruteForceNetwork:
    """In-memory reference graph that enumerates every co-inventor pair in the given links."""

    def __init__(self, links):
        self.teams = defaultdict(set)
        for patent, inventor, *_ in links:
            if patent is not None and inventor is not None:
                self.teams[patent].add(inventor)
        self.patents = Counter(
            inventor for team in self.teams.values() for inventor in team
        )
        self.pairs = Counter(
            p for team in self.teams.values() for p in combinations(sorted(team), 2)
        )
        self.neighbours = defaultdict(set)
        for a, b in self.pairs:
            self.neighbours[a].add(b)
            self.neighbours[b].add(a)

    def distances(self, origin=None):
        if origin is None:
            origin = min(
                self.patents, key=lambda inventor: (-self.patents[inventor], inventor)
            )
        hops, queue = {origin: 0}, [origin]
        for inventor in queue:
            for neighbour in self.neighbours.get(inventor, set()) - hops.keys():
                hops[neighbour] = hops[inventor] + 1
                queue.append(neighbour)
        return hops

    def networks(self):
        components = {}
        for inventor in self.patents:
            if inventor not in components:
                members = self.distances(inventor)
                components |= dict.fromkeys(members, (min(members), len(members)))
        return [(inventor, *component) for inventor, component in components.items()]

    def influence(self, iterations):
        adjacency = self.neighbours
        rank = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(iterations):
            rank = {
                a: 0.15 / len(adjacency)
                + 0.85 * sum(rank[b] / len(adjacency[b]) for b in adjacency[a])
                for a in adjacency
            }
        return [
            (inventor, len(adjacency[inventor]), score)
            for inventor, score in rank.items()
        ]

    def modularity_of(self, communities):
        """Assert that the rows are a valid community assignment and return its modularity."""
        community_of = {inventor: community for inventor, community, _ in communities}
        assert (
            len(community_of) == len(communities)
            and community_of.keys() == self.neighbours.keys()
        )
        members = defaultdict(list)
        for inventor, community in community_of.items():
            members[community].append(inventor)
        component_of = {
            inventor: component for inventor, component, _ in self.networks()
        }
        for inventor, community, size in communities:
            assert (community, size) == (
                min(members[community]),
                len(members[community]),
            )
            assert component_of[inventor] == component_of[community]
        internal_edges = sum(community_of[a] == community_of[b] for a, b in self.pairs)
        degree_sums = [
            sum(len(self.neighbours[inventor]) for inventor in group)
            for group in members.values()
        ]
        return internal_edges / len(self.pairs) - sum(
            (degree / sum(degree_sums)) ** 2 for degree in degree_sums
        )


def make_edge_case_links():
    """Build overlapping large teams, random small teams, a chain, isolated nodes, duplicates and nulls."""
    rng = random.Random(5)
    links = [("big1", f"i{n}") for n in range(0, 14)] + [
        ("big2", f"i{n}") for n in range(9, 25)
    ]
    links += [("big3", f"i{n}") for n in range(12, 20)] + [
        ("big4", f"z{n}") for n in range(9)
    ]
    links += [
        (f"p{n}", f"i{rng.randrange(70)}") for n in range(40) for _ in range(n % 4)
    ]
    links += [(f"step{n}", f"c{n + offset}") for n in range(4) for offset in (0, 1)]
    links += [
        ("tie", "c0"),
        ("tie", "i0"),
        ("", ""),
        ("", "𝛼"),
        ("u", "～"),
        ("u", "𝛼"),
    ]
    links += [
        ("solo", "loner"),
        (None, "ghost"),
        (None, "i1"),
        ("p1", None),
        ("solo", None),
    ]
    return links + [
        (patent, inventor, "second owner") for patent, inventor in links[::3]
    ]


def relationships(spark, links):
    return create_df(spark, "raw_relationships", links)


@pytest.mark.parametrize("block_size", [1, 4, 128])
def test_co_inventor_pairs_are_independent_of_block_size(spark, block_size):
    pairs_df = teams.co_inventor_pairs(
        relationships(spark, make_edge_case_links()), block_size
    )
    assert_rows_equal(
        pairs_df,
        [
            (*pair, count)
            for pair, count in BruteForceNetwork(make_edge_case_links()).pairs.items()
        ],
    )


def test_connected_components_match_reference(spark):
    result_df = network.inventor_networks(relationships(spark, make_edge_case_links()))
    assert_rows_equal(result_df, BruteForceNetwork(make_edge_case_links()).networks())


def test_connected_components_with_long_chain_split_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(network.components, "BATCHES_PER_CHUNK", 2)
    links = make_edge_case_links() + [
        (f"q{n}", f"k{n + offset:04}") for n in range(2000) for offset in (0, 1)
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        result_df = network.inventor_networks(relationships(spark, links))
    assert_rows_equal(result_df, BruteForceNetwork(links).networks())


@pytest.mark.parametrize("origin", [None, "", "loner"])
def test_distances_match_reference(spark, origin):
    result_df = network.collaboration_distance(
        relationships(spark, make_edge_case_links()), origin
    )
    assert_rows_equal(
        result_df, BruteForceNetwork(make_edge_case_links()).distances(origin).items()
    )


def test_distance_has_no_depth_limit(spark):
    links = [(f"p{n}", f"i{n + offset:02}") for n in range(40) for offset in (0, 1)]
    result_df = network.collaboration_distance(relationships(spark, links))
    assert_rows_equal(result_df, [(f"i{n:02}", abs(n - 1)) for n in range(41)])


@pytest.mark.parametrize("large_team", [1, 5, 128])
def test_influence_is_independent_of_large_team_threshold(spark, large_team):
    result_df = network.inventor_influence(
        relationships(spark, make_edge_case_links()), 6, large_team=large_team
    )
    assert_rows_equal(result_df, BruteForceNetwork(make_edge_case_links()).influence(6))


def test_results_match_reference_with_hubs_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(network.influence, "HUB", 3)
    monkeypatch.setattr(network.distance, "HUB", 3)
    monkeypatch.setattr(network.distance, "FEWEST_TO_DROP", 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    links_df = relationships(spark, make_edge_case_links())
    reference = BruteForceNetwork(make_edge_case_links())
    assert_rows_equal(network.inventor_influence(links_df, 3), reference.influence(3))
    assert_rows_equal(
        network.collaboration_distance(links_df), reference.distances().items()
    )


@pytest.mark.parametrize("large_team", [5, 128])
def test_ring_of_cliques_yields_one_community_per_clique(spark, large_team):
    links = [(f"clique{c}", f"i{c}{n}") for c in range(8) for n in range(4 + c)]
    for clique in range(8):
        links += [
            (f"tie{clique}", f"i{clique}0"),
            (f"tie{clique}", f"i{(clique + 1) % 8}1"),
        ]
    result_df = network.research_communities(
        relationships(spark, links), large_team=large_team
    )
    assert_rows_equal(
        result_df,
        [(f"i{c}{n}", f"i{c}0", 4 + c) for c in range(8) for n in range(4 + c)],
    )


@pytest.mark.parametrize("large_team", [5, 128, 10**9])
def test_large_team_spanning_communities_does_not_merge_them(spark, large_team):
    groups = {name: [f"{name}{n:03}" for n in range(283)] for name in "abc"}
    links = [
        ("across", member) for members in groups.values() for member in members[:43]
    ]
    for name, members in groups.items():
        for start in range(43, 283, 80):
            team = members[:43] + members[start : start + 80]
            links += [(f"{name}-{start}", member) for member in team]
    result_df = network.research_communities(relationships(spark, links), large_team)
    assert_rows_equal(
        result_df,
        [(member, f"{name}000", 283) for name in groups for member in groups[name]],
    )


def test_communities_are_independent_of_large_team_threshold(spark):
    links_df = relationships(spark, make_edge_case_links())
    pairwise_rows = network.research_communities(links_df).collect()
    assert_rows_equal(
        network.research_communities(links_df, large_team=2), pairwise_rows
    )


def make_overlapping_teams(num_inventors):
    rng = random.Random(3)
    return [
        (
            f"p{team}",
            f"i{(team + rng.randrange(12 if team % 9 else num_inventors)) % num_inventors:05}",
        )
        for team in range(num_inventors)
        for _ in range(3)
    ]


def test_communities_match_between_incremental_and_full_passes(spark, monkeypatch):
    links_df = relationships(spark, make_overlapping_teams(120))
    monkeypatch.setattr(network.communities, "_UNREST", 0.99)
    incremental_rows = network.research_communities(links_df).collect()
    monkeypatch.setattr(network.communities, "_UNREST", -1)
    monkeypatch.setattr(network.communities, "HUB", 3)
    assert_rows_equal(network.research_communities(links_df), incremental_rows)


def test_converged_communities_are_not_shuffled_in_every_pass(spark, monkeypatch):
    links = [
        (f"team{n // 60}", f"member{n:05}") for n in range(6_000)
    ] + make_overlapping_teams(24)
    shuffle_sizes = []
    original_one_pass = network.communities._one_pass

    def measure_pass(*args):
        result, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: original_one_pass(*args)
        )
        shuffle_sizes.append(shuffle_bytes)
        return result

    monkeypatch.setattr(network.communities, "_one_pass", measure_pass)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = network.research_communities(relationships(spark, links))
    assert result_df.filter("community_size = 60").count() == 6_000
    assert shuffle_sizes[-1] < shuffle_sizes[0] / 10


def test_communities_are_unchanged_when_inventors_exceed_broadcast_limit(
    spark, monkeypatch
):
    pair_links = [(f"couple{n // 2}", f"member{n:05}") for n in range(2_000)]
    links_df = relationships(spark, pair_links + make_overlapping_teams(24))
    expected = network.research_communities(links_df).collect()
    shuffle_sizes = []
    original_ties_of_few = network.communities._ties_of_few

    def measure_ties_of_few(*args):
        edges_df = original_ties_of_few(*args)
        shuffle_sizes.append(measure_shuffle_bytes(spark, edges_df.collect)[1])
        return edges_df

    monkeypatch.setattr(network.communities, "_ties_of_few", measure_ties_of_few)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_500)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(network.research_communities(links_df), expected)
    assert shuffle_sizes[-1] == 0


def test_hub_node_does_not_merge_communities(spark):
    links = [
        (f"clique{c}", member)
        for c in range(30)
        for member in ["a hub", *(f"i{c}-{n}" for n in range(6))]
    ]
    communities = collect_rows(
        network.research_communities(relationships(spark, links))
    )
    assert BruteForceNetwork(links).modularity_of(communities) > 0.6


def test_community_assignment_is_valid_for_edge_case_links(spark):
    communities = collect_rows(
        network.research_communities(
            relationships(spark, make_edge_case_links()), large_team=5
        )
    )
    assert BruteForceNetwork(make_edge_case_links()).modularity_of(communities) > 0.25


def test_huge_team_is_processed_without_enumerating_pairs(spark):
    team_size = 30_000
    links = [("huge", f"i{n:05}") for n in range(team_size)] + [
        ("p", "i00000"),
        ("p", "outsider"),
    ]
    links_df = relationships(spark, links)
    assert_rows_equal(
        network.inventor_networks(links_df).drop("inventor_id").distinct(),
        [("i00000", team_size + 1)],
    )
    assert_rows_equal(
        network.collaboration_distance(links_df).groupBy("distance").count(),
        [(0, 1), (1, team_size)],
    )
    influence_df = network.inventor_influence(links_df, iterations=2)
    assert_rows_equal(
        influence_df.groupBy("co_inventors").count(),
        [(1, 1), (team_size, 1), (team_size - 1, team_size - 1)],
    )
    assert influence_df.groupBy().sum("influence").first()[0] == pytest.approx(1)
    assert (
        network.research_communities(links_df).filter("community_id = 'i00000'").count()
        >= team_size
    )


@pytest.mark.parametrize("links", [[], [("1", "a"), ("2", "b"), (None, "c")]])
def test_graph_without_edges(spark, links):
    links_df = relationships(spark, links)
    assert_rows_equal(
        network.inventor_networks(links_df), BruteForceNetwork(links).networks()
    )
    assert_rows_equal(
        network.collaboration_distance(links_df), [("a", 0)] if links else []
    )
    assert network.inventor_influence(links_df).isEmpty()
    assert network.research_communities(links_df).isEmpty()


def test_collaboration_queries_on_sample_data(spark, larger_sample_dir):
    reference = BruteForceNetwork(
        read_raw_table(spark, larger_sample_dir, "relationships").collect()
    )
    assert_rows_equal(
        collaboration.inventor_networks(spark, larger_sample_dir), reference.networks()
    )
    distances_df = collaboration.collaboration_distance(spark, larger_sample_dir)
    assert_rows_equal(distances_df, reference.distances().items())
    communities_df = collaboration.research_communities(spark, larger_sample_dir)
    assert reference.modularity_of(collect_rows(communities_df)) > 0.75
