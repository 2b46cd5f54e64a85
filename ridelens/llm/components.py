"""Connected components of a link table, computed by repeated contraction.

Every round gives each node a random rank and lets it follow its lowest-ranked
neighbour (or stay). Links then join the nodes that were followed, and links
within one node vanish. The expected number of nodes shrinks by a constant factor
each round, for chains as well as for stars, so a few rounds suffice at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import fresh_location


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back; later steps start from the files."""
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two columns of ids, in any direction and any number of copies.
    Returns ``id`` and ``component_id``, one row per id that occurs in a link;
    links with a null end are ignored. No node's links are gathered in one place:
    each round only takes minimums and joins on ids.
    """
    first, second = links.columns
    edges = stored(
        spark,
        links.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
        .where(F.col("a").isNotNull() & F.col(first).isNotNull() & F.col(second).isNotNull())
        .distinct(),
        "links",
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    followed, rounds = [], 0
    open_edges = edges.where("a != b")
    while not open_edges.isEmpty():
        both = open_edges.select(
            F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
            .alias("e")
        ).select(F.col("e.a").alias("id"), F.col("e.b").alias("other"))

        def ranked(column: str):
            return F.struct(F.xxhash64(F.col(column), F.lit(rounds)).alias("rank"), F.col(column).alias("id"))

        lowest = both.groupBy("id").agg(F.min(ranked("other")).alias("other"))
        step = stored(
            spark, lowest.select("id", F.least(ranked("id"), F.col("other"))["id"].alias("next")), "followed"
        )
        followed.append(step)
        open_edges = stored(
            spark,
            open_edges.join(step.toDF("a", "next_a"), "a")
            .join(step.toDF("b", "next_b"), "b")
            .where("next_a != next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .distinct(),
            "links",
        )
        rounds += 1

    reached = nodes.withColumn("root", F.col("id"))
    for step in followed:
        reached = reached.join(step.toDF("root", "next"), "root", "left").select(
            "id", F.coalesce("next", "root").alias("root")
        )
    reached = stored(spark, reached, "reached")
    smallest = reached.groupBy("root").agg(F.min("id").alias("component_id"))
    return reached.join(smallest, "root").select("id", "component_id")
