"""Component labels on shapes that need many steps when labels move link by link."""

from paylake.operators.components import component_labels, connected_components


def test_a_long_chain_is_one_component(spark):
    order = [(i * 7919) % 600 for i in range(600)]  # every number below 600 once, in scattered order
    chain = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (5, None)], "a int, b int")
    labels = {r.node: r.label for r in component_labels(chain, "a", "b").collect()}
    assert labels == {i: 0 for i in range(600)} | {1000: 1000, 1001: 1000}


def test_two_sided_labels(spark):
    edges = spark.createDataFrame([("c1", "x"), ("c2", "x"), ("c2", "y"), ("c3", "y"), ("c4", "z"), ("c4", "z")], "card string, device string")
    rows = {(r.card, r.device): r.label for r in connected_components(edges, "card", "device").collect()}
    assert rows == {("c1", "x"): "c1", ("c2", "x"): "c1", ("c2", "y"): "c1", ("c3", "y"): "c1", ("c4", "z"): "c4"}
