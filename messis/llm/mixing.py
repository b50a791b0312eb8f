"""Mix document sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean brings its source to
its target share. The draw inverts the distribution at a number hashed from the document's id, so a
retried task and a second run repeat the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.session import cut_lineage
from messis.sources.tables import read_table

#: Sources whose rates may be broadcast; beyond that they are joined by a shuffle.
BROADCAST_SOURCES = 20_000
#: Largest mean of one draw. A larger mean is drawn as a sum, which has the same distribution.
DRAW = 32.0


def _cumulative(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable with a mean of at most DRAW."""
    steps = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(steps, start, step, lambda state: state["sums"])


def mix_sources(docs: DataFrame, flatten: float = 0.5, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """Repeat or leave out the documents of each source to reach its target share, in random order.

    Targets are ``weights`` (shares of the result by source, in any unit; unnamed sources get none) or, by default,
    each source's number of documents to the power ``flatten``. The expected size of the result is that
    of ``docs``. All columns of ``docs`` return, with ``copy`` (from 0) replacing one of that name.
    A null source is a source of its own, and documents with null ids draw by their text.
    """
    columns = [c for c in docs.columns if c.lower() != "copy"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    sizes = rows.groupBy(F.col("row.source").alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(flatten))
    else:
        share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("source")), F.lit(0.0)) if weights else F.lit(0.0)
    sizes = cut_lineage(sizes.withColumn("share", share.cast("double")))
    total, shares, sources = sizes.agg(F.sum("n"), F.sum("share"), F.count("*")).first()
    mean = F.lit(float(total or 0)) * F.col("share") / F.lit(shares or 1.0) / F.col("n")
    draws = F.greatest(F.lit(1), F.ceil(mean / DRAW)).cast("int")
    rates = sizes.select("source", draws.alias("draws"), _cumulative(mean / draws).alias("sums"))
    if sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    identity = F.coalesce(F.col("row.doc_id").cast("long"), F.xxhash64("row.text"))
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64(identity, i, F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = lambda i: F.size(F.filter("sums", lambda p: p < uniform(i)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, i: n + drawn(i))
    repeated = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source"))).withColumn("copies", copies).where("copies > 0")
    exploded = repeated.select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), identity.alias("identity"))
    place = F.xxhash64("identity", "copy", F.lit(seed + 1))
    return exploded.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that small sources are seen more often than their size alone gives."""
    return mix_sources(read_table(spark, data_dir, "documents"))
