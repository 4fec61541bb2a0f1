"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the smallest node it can reach: ``node``, ``root``.

    Alternating star contractions: each node's larger, then its smaller
    neighbours are linked to its smallest one, until all links are such stars.
    Links never multiply, and a node with very many links only takes part in
    combinable minima and in joins that can be split.  Null and self links
    carry nothing.
    """
    links = stored(_falling(links.select("a", "b")), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = _falling(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = stored(_falling(links.select("link.*")), "links")
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _falling(links: DataFrame) -> DataFrame:
    """Distinct links from a larger to a smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
