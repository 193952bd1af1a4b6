"""Mix sources to target weights by repeating documents a random number of times.

A source's repetition rate is its target size over its present size.  Every document is
repeated a Poisson number of times with that mean: a uniform number taken from a seeded hash
of the document is looked up in the distribution's cumulative probabilities.  The same seed
gives the same mixture on any cluster.  A rate above ``PART_RATE`` is drawn in equal parts,
whose sum has the wanted distribution, so the table of probabilities stays short at any
rate.  The copies are then dealt out in random order over all partitions.

A null source is a source of its own; a null text has size 0.  A source that has no text at all
has the rate 1, unless given weights leave it out.  Rows that are equal in
``doc_id`` and text are drawn alike.  An empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import work_path

#: Mean above which a document is drawn in parts.
PART_RATE = 8.0
#: Counts in the table; a Poisson number of mean 8 is larger with a chance below 2**-53.
MOST_COUNTS = 50


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) from a hash of the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(2 ** 53))


def cumulative_poisson(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... repetitions."""
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), F.array(first).alias("cdf"))

    def step(done: Column, k: Column) -> Column:
        p = done["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(done["cdf"], F.array(F.element_at(done["cdf"], -1) + p)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_COUNTS)), start, step)["cdf"]


def repetition_rates(docs: DataFrame, source: str, size: Column, weights: Mapping[str, float] | None,
                     temperature: float) -> DataFrame:
    """Each source's mean repetition rate, the parts it is drawn in and their distribution."""
    sizes = docs.select(F.col(f"`{source}`").alias("mixed_source"), size.alias("size")).groupBy("mixed_source").agg(
        F.sum("size").cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("mixed_source")], F.lit(0.0)) if pairs else F.lit(0.0)
    weighed = sizes.withColumn("weight", weight)
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).otherwise(0.0)
    # a source without any text has no size to scale, so its documents stay as they are
    rate = F.when(F.col("size") > 0, rate).otherwise(F.lit(1.0) if weights is None else (F.col("weight") > 0).cast("double"))
    return (weighed.join(F.broadcast(totals)).withColumn("rate", rate)  # one row of totals
            .withColumn("parts", F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)))
            .withColumn("chances", cumulative_poisson(F.col("rate") / F.col("parts")))
            .select("mixed_source", "rate", "parts", "chances"))


def mix_sources(docs: DataFrame, source: str = "source", weights: Mapping[str, float] | None = None,
                temperature: float = 0.7, size: str = "char_length(text)", seed: int = 17) -> DataFrame:
    """The mixture: every column of ``docs`` and ``copy`` (1, 2, ...), in random order.

    ``weights`` gives each source's share of the mixture's size; sources it leaves out are
    left out.  Without it, a source weighs its size to the power ``temperature``, which
    lifts small sources.  The mixture is about as large as the input.
    """
    spark = docs.sparkSession
    path = work_path(spark, "repetition-rates")
    repetition_rates(docs, source, F.coalesce(F.expr(size), F.lit(0)), weights, temperature).write.parquet(path)
    rates = spark.read.parquet(path)  # read again, so that the planner knows its size when it picks the join
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{source}`").alias("row_source"),
                       F.xxhash64("doc_id", "text").alias("identity"))
    drawn = (rows.join(rates, F.col("row_source").eqNullSafe(F.col("mixed_source")))
             .withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), F.col("parts"))))
             .withColumn("chance", uniform(seed, F.col("identity"), F.col("part"))))
    copies = (drawn.withColumn("times", F.size(F.filter("chances", lambda c: c <= F.col("chance"))))
              .where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times"))))
              # copies are numbered across the parts in turn
              .withColumn("number", (F.col("turn") - 1) * F.col("parts") + F.col("part")))
    place = F.xxhash64(F.lit(seed + 1), F.col("identity"), F.col("number"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "copy"]
    return (copies.select("row", "number", place.alias("place")).repartition("place").sortWithinPartitions("place")
            .select(*kept, F.col("number").alias("copy")))
