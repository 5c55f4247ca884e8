import random

from riskloom.operators.components import connected_components
from riskloom.operators.small import create_local_df


def test_maps_nodes_to_minimum_id_in_component(spark, as_if_large):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(400, 900)), (5_000, 5_000)]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(300)
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    actual = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(
        create_local_df(spark, [], "a bigint, b bigint")
    ).isEmpty()
