"""Mixing of document sources to target weights, by weighted sampling without replacement.

Each document draws a key from an exponential distribution whose rate is its quality
weight (Efraimidis and Spirakis); the documents with the smallest keys of a source
are its sample. A source whose target exceeds its size is taken whole as often as it
fits, and the sample fills the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from carelake.llm.words import WORD
from carelake.session import new_work_dir

#: Quality weights, and the share of symbols among the characters up to which they hold.
QUALITY_LEVELS = {1.0: 0.01, 0.5: 0.05, 0.25: None}


def word_count(text: str | Column = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: str | Column = "text") -> Column:
    """1 for clean text, less for text with many symbols."""
    share = F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / F.greatest(F.length(text), F.lit(1))
    weight = F.when(F.coalesce(share, F.lit(0.0)) < QUALITY_LEVELS[1.0], 1.0)
    return weight.when(share < QUALITY_LEVELS[0.5], 0.5).otherwise(0.25)


def sampling_key(seed: int, doc_id: str | Column = "doc_id", text: str | Column = "text") -> Column:
    """The same for equal doc_id and text in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality_weight(text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Adds target: shares of the total size by weight, none above most_epochs times its source.

    Sources in code-point order (null last) take the weights in turn. ``sizes`` has one
    row per source, so that the windows over all of them stay small.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * float(most_epochs))
            .withColumn("room", F.col("most") / F.col("weight"))
            # What a unit of weight gets if all sources with less room are at their most.
            .withColumn("unit", (F.sum("source_size").over(every) - before) / left)
            .withColumn("unit", F.max(F.when(F.col("room") > F.col("unit"), F.col("unit"))).over(every))
            .withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("unit"), "most")))
            .drop("weight", "most", "room", "unit"))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...], most_epochs: int, seed: int) -> DataFrame:
    """Per source: source_size, target, epochs (whole passes) and last_key, up to which keys are in the sample.

    The running sum over a source goes in two steps, over about as many ranges of keys
    as each range has documents, so that no task sorts a whole source.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "mixing")
    docs.select("source", word_count().alias("size"), quality_weight().alias("quality"),
                sampling_key(seed).alias("key")).write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    levels = {f"n_{i}": level for i, level in enumerate(QUALITY_LEVELS)}
    sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"),
                                       *(F.count_if(F.col("quality") == w).alias(n) for n, w in levels.items()))
    targets = (source_targets(sizes, weights, most_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "of_source"))
    targets.write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")

    same = F.col("source").eqNullSafe(F.col("of_source"))
    smaller = sum(F.col(n) * (1 - F.exp(-F.col("key") * w)) for n, w in levels.items()) / F.col("n_docs")
    ranges = F.ceil(F.sqrt("n_docs"))
    placed = (keys.join(targets, same).where("budget > 0")
              .withColumn("range", F.least(F.floor(smaller * ranges), ranges - 1)))
    sums = placed.groupBy("of_source", "range", "budget").agg(F.sum("size").alias("size"), F.max("key").alias("key"))
    upto = F.sum("size").over(Window.partitionBy("of_source").orderBy("range"))
    sums = sums.withColumn("upto", upto)
    whole = sums.where("upto <= budget").groupBy("of_source").agg(F.max("key").alias("last_key"))
    edge = (sums.where("upto > budget and upto - size <= budget")
            .select(F.col("of_source").alias("edge_source"), F.col("range").alias("edge_range"), (F.col("upto") - F.col("size")).alias("before")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of_source", "range").orderBy("key"))
    part = (placed.join(edge, F.col("of_source").eqNullSafe(F.col("edge_source")) & (F.col("range") == F.col("edge_range")))
            .withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("budget"))
            .groupBy("of_source").agg(F.max("key").alias("last_key")))
    last = (whole.unionByName(part).groupBy(F.col("of_source").alias("last_source")).agg(F.max("last_key").alias("last_key")))
    (targets.join(last, F.col("of_source").eqNullSafe(F.col("last_source")), "left")
     .select("of_source", "source_size", "target", "epochs", "last_key").write.parquet(f"{work}/plan"))
    return spark.read.parquet(f"{work}/plan")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The documents with size, source_size, target and times (how often the mix takes the document).

    Input columns with these names are replaced. The words taken from a source differ
    from its target by half a document at most. Documents without words go with their
    keys like others; rows with equal doc_id and text are taken together. All other
    columns pass through, whatever their names.
    """
    plan = mixing_plan(docs, weights, most_epochs, seed)
    docs = docs.drop("size", "source_size", "target", "times")
    picked = F.coalesce(sampling_key(seed, docs["doc_id"], docs["text"]) <= plan["last_key"], F.lit(False)).cast("long")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["of_source"]))
            .select(*(docs[c] for c in docs.columns), word_count(docs["text"]).alias("size"), plan["source_size"], plan["target"],
                    (plan["epochs"] + picked).alias("times")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of the input."""
    columns = docs.columns
    mixed = mix_sources(docs.select(F.struct(*columns).alias("doc"), "doc_id", "source", "text"), **options)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).where("times > 0").select("doc.*")
