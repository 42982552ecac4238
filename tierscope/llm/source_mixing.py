"""Bring the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.components import broadcast_if_small
from tierscope.session import materialize

#: Larger rates are split into equal parts of at most this, as Poisson counts add up.
PART_RATE = 8.0
#: The chance of a larger count at PART_RATE is below the resolution of a hash.
LARGEST_COUNT = 60


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) drawn from the hash of `keys`."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def source_rates(docs: DataFrame, source_col: str, text_col: str, weights: DataFrame | None = None, flatten: float = 0.5) -> DataFrame:
    """Mean repetitions of each source's documents that give the sources their target shares of the bytes.

    `weights` holds (source, weight); a source without a weight gets 0.  By
    default the weight of a source is its bytes to the power `flatten`, which
    raises small sources.  The expected size of the mixture is that of the
    corpus.  Returns (source, rate); documents without a source are one source.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select("source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sizes = materialize(sizes)
    whole = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
    if not whole[1]:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (F.col("weight") / whole[1] * whole[0] / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Repeat every document a Poisson number of times and shuffle the copies over all partitions.

    The count inverts the Poisson distribution of the source's rate at a
    number hashed from seed, id and text: a rerun repeats the same documents.
    Returns the columns of `docs` and, last, `copy_number` from 0, with as many
    underscores before its name as it takes to differ from theirs.  Rows with a
    null id, text or source take part; repeated rows get equal counts.
    """
    rates = source_rates(docs, source_col, text_col, weights)
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    steps = F.sequence(F.lit(1), F.lit(LARGEST_COUNT))
    start = F.struct(F.exp(-F.col("part_rate")).alias("chance"), F.array(F.exp(-F.col("part_rate"))).alias("below"))

    def add(state: Column, count: Column) -> Column:
        chance = state["chance"] * F.col("part_rate") / count
        return F.struct(chance.alias("chance"), F.concat(state["below"], F.array(F.element_at(state["below"], -1) + chance)).alias("below"))

    rates = rates.withColumn("parts", parts).withColumn("part_rate", F.col("rate") / F.col("parts"))
    rates = materialize(rates.select("source", "parts", F.aggregate(steps, start, add, lambda s: s["below"]).alias("below")))

    row = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"))
    joined = row.join(broadcast_if_small(rates, 100_000), F.col("of").eqNullSafe(F.col("source")))
    counts = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda part: F.size(F.filter("below", lambda b: b <= _uniform(F.col("key"), part))))
    copies = joined.withColumn("copies", F.aggregate(counts, F.lit(0), lambda a, b: a + b)).where("copies > 0")
    copies = copies.select("row", "key", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy_number"))
    number = "copy_number"
    while number.lower() in map(str.lower, docs.columns):
        number = f"_{number}"
    order = F.xxhash64(F.lit(seed + 1), F.col("key"), F.col("copy_number"))
    return copies.withColumn("place", order).repartition("place").sortWithinPartitions("place").select("row.*", F.col("copy_number").alias(number))
