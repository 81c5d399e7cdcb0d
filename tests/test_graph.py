"""Connected components: long chains, stars, repeated and empty links."""

from rental_warehouse.operators.graph import connected_components, connected_hosts


def _roots(spark, links, kind="bigint"):
    df = spark.createDataFrame(links, f"a {kind}, b {kind}")
    return dict(map(tuple, connected_components(df).collect()))


def test_chain_of_hundreds_is_one_component(spark):
    ids = [(i * 37) % 401 for i in range(401)]
    assert _roots(spark, list(zip(ids, ids[1:]))) == {i: 0 for i in range(401)}


def test_star_and_separate_pair(spark):
    links = [(5, i) for i in range(10, 300)] + [(7, 8), (8, 7), (9, 9), (None, 3)]
    assert _roots(spark, links) == {5: 5, **{i: 5 for i in range(10, 300)}, 7: 7, 8: 7}


def test_no_links(spark):
    assert _roots(spark, []) == {}


def test_hosts_in_a_long_licence_chain_form_one_group(spark):
    rows = [(h, f"L{k}") for h in range(300) for k in (h, h + 1)] + [(900, "L900")]
    got = dict(map(tuple, connected_hosts(spark.createDataFrame(rows, "host_id bigint, licence string")).collect()))
    assert got == {**{h: 0 for h in range(300)}, 900: 900}
