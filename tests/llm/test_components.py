import random

import numpy as np
import pyarrow as pa

from shelfscore.llm import components
from tests.llm.support import reference_connected_components


def test_long_chain_and_large_star_across_partitions(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 900)
    chain = nodes[:200]
    star = nodes[200:600]
    other_nodes = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(150)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    result_df = components.assign_component_ids(
        session.createDataFrame(pa.table({"node": nodes, "first_id": nodes})),
        session.createDataFrame(pa.table([*map(list, zip(*edges))], ["a", "b"])),
    )
    assert dict(result_df.collect()) == reference_connected_components(nodes, edges)


def test_chunked_contraction_keeps_edges_of_a_node_together(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 2)
    edges = pa.table({"node": [5, 9, 9, 9], "parent": [4, 1, 2, 3]})
    result = pa.Table.from_batches(
        components._contract_edges(edges.to_batches(2))
    ).to_pydict()
    assert dict(zip(result["node"], result["parent"])) == {5: 4, 2: 1, 3: 1, 9: 1}


def test_stars_map_nodes_to_component_minimum():
    nodes, roots = components.stars(np.array([7, 3, 20, 8]), np.array([5, 5, 10, 8]))
    assert dict(zip(nodes, roots)) == {5: 3, 7: 3, 20: 10}
