"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed


#: Links that one task takes.
TOGETHER = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b): the component is its smallest node.

    Large-star and small-star steps alternate until nothing changes: each node hands its larger,
    then its smaller neighbours to the smallest neighbour it knows. The number of rounds grows with
    the logarithm of the longest path, and no node's neighbours are gathered in one place. Links
    with a null end and links of a node with itself add nothing. Nodes are of any type with an order.

    A round shuffles several times, and every task of a shuffle writes files of its own. So the tasks
    are as many as the links need, not as many as the session has shuffle partitions.
    """
    stars = checkpointed(
        links.where("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before, now = None, _fingerprint(stars)
    while now != before and now[0]:
        tasks = 1 + now[0] // TOGETHER
        few = stars.coalesce(tasks)
        both = few.unionByName(few.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _with_least(both, tasks)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
            .coalesce(tasks)
        )
        small = _with_least(large, tasks)
        stars = checkpointed(
            small.where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .distinct()
            .coalesce(tasks)
        )
        before, now = now, _fingerprint(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_least(links: DataFrame, tasks: int) -> DataFrame:
    # The node comes out of an aggregate function: Spark then shuffles both sides for the join, and can
    # split the links of a node that has very many.
    least = links.groupBy("a").agg(F.max("a").alias("node"), F.min("b").alias("least")).select("node", "least").coalesce(tasks)
    return links.join(least, F.col("a") == F.col("node")).drop("node").coalesce(tasks)
