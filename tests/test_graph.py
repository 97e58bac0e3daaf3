"""Connected groups of vertices."""

from fleetlens.operators.graph import connected_components


def test_a_long_chain_is_one_group(spark):
    vertices = spark.range(1003).toDF("id")
    chain = spark.range(1, 1000).selectExpr("id * 7 % 1000 as src", "(id - 1) * 7 % 1000 as dst")
    got = {r["id"]: r["component"] for r in connected_components(vertices, chain).collect()}
    assert got == {i: 0 if i < 1000 else i for i in range(1003)}


def test_loops_and_missing_ends_join_nothing(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("b",)], "id string")
    edges = spark.createDataFrame([("a", "a"), (None, "b")], "src string, dst string")
    assert sorted(map(tuple, connected_components(vertices, edges).collect())) == [("a", "a"), ("b", "b")]
