"""Connected components on invented graphs."""

import random

from pressline.operators.graph import components, connected_components


def test_a_long_chain_is_one_component(spark):
    order = list(range(1100))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = {r["id"]: r["component"] for r in components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 1100)}


def test_nulls_repeats_and_self_links_do_not_count(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None)], "a long, b long")
    assert [tuple(r) for r in components(edges, "a", "b").collect()] == [(2, 1)]
    assert components(edges.where("a > 9"), "a", "b").count() == 0


def test_two_sided_labels_include_single_nodes(spark):
    edges = spark.createDataFrame([("e1", "b"), ("e1", "a"), ("e2", "b"), ("e3", "c")], "e string, c string")
    cities, editions = connected_components(edges, "e", "c")
    assert {tuple(r) for r in cities.collect()} == {("a", "a"), ("b", "a"), ("c", "c")}
    assert {tuple(r) for r in editions.collect()} == {("e1", "a"), ("e2", "a"), ("e3", "c")}
