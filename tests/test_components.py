"""Connected components on graphs that each test builds."""

import random

from bankscope.functions.components import connected_components


def test_long_chain_is_one_component(spark):
    ids = list(range(400))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (1001, 1000), (5, 5), (None, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(400), 0), 1000: 1000, 1001: 1000}
