"""Mix sources to target weights and deal the result out to shards.

Documents fall into blocks of their source by a hash, so blocks are small and
random whatever a source's size. A source is taken as whole passes over its
blocks and one partial pass. A splitting tree then deals the drawn blocks to
the output shards: each node cuts its blocks, in random order, into two halves
of equal number. What a half gets of every source is thereby a multivariate
hypergeometric draw, and the quotas of all shards add up exactly. Inside a
shard, rows carry a random position to sort by.

Only tables of sources and blocks are ordered as a whole; documents never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from coinframe.llm.columns import WORD
from coinframe.session import materialize

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 1000
SHARD_LEVELS = 4  # 2 ** 4 shards


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _placed(docs: DataFrame, id_column: str, source_column: str, text_column: str) -> DataFrame:
    """Add ``_source`` (never null) and ``_draw``, a random number fixed by id and text."""
    source = F.col(source_column).cast("string")
    return docs.withColumns({"_source": F.when(source.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), source)),
                             "_draw": F.xxhash64(F.lit("mix"), F.col(id_column), F.col(text_column))})


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size by weight. None gets more than ``most_repeats`` times its own
    size: sources are taken from the first to reach that limit to the last, and
    the rest of the total goes to those that remain.
    """
    turn = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    every = W.partitionBy()
    before = W.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(W.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(every))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
            .drop("weight", "limit", "level"))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...], most_repeats: int, levels: int) -> DataFrame:
    """One row per source block: its source's figures, the shards of its whole passes, and the partial pass.

    The partial pass takes the documents of a block whose ``_draw`` is at most ``cut``.
    """
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = source_targets(sources.withColumn("source", F.when(F.col("_source") != "0", F.substring("_source", 2, 2**31 - 1))), weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size") + 1e-9), F.lit(most_repeats))).otherwise(0)
    sources = materialize(sources.withColumns({"passes": whole.cast("int"), "blocks": F.ceil(F.col("documents") / BLOCK_DOCUMENTS).cast("int")})
                          .withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))))
    in_blocks = sized.join(sources.select("_source", "blocks"), "_source").withColumn("block", block())
    sizes = in_blocks.groupBy("_source", "block").agg(F.sum("size").alias("block_size"))
    through = F.coalesce(F.sum("block_size").over(W.partitionBy("_source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    blocks = materialize(sizes.withColumn("before", through).join(sources, "_source"))

    # In the block where the partial pass ends, take documents up to the nearest to the target.
    last = blocks.where("before < rest and before + block_size > rest").select("_source", "block", (F.col("rest") - F.col("before")).alias("room"))
    so_far = F.sum("size").over(W.partitionBy("_source", "block").orderBy("_draw"))
    cuts = (in_blocks.join(last, ["_source", "block"]).withColumn("so_far", so_far).where(F.col("so_far") - F.col("size") / 2 <= F.col("room"))
            .groupBy("_source", "block").agg(F.max("_draw").alias("inner_cut")))
    planned = blocks.join(cuts, ["_source", "block"], "left").withColumn(
        "cut", F.when(F.col("before") + F.col("block_size") <= F.col("rest"), F.lit(2**63 - 1)).otherwise(F.col("inner_cut")))

    units = planned.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes")))).where("pass < passes or cut is not null").withColumn("shard", F.lit(0))
    for level in range(levels):
        node = W.partitionBy("shard")
        order = F.row_number().over(node.orderBy(F.xxhash64(F.lit(level), "_source", "block", "pass"), "_source", "block", "pass"))
        units = units.withColumn("right", (order * 2 > F.count("*").over(node)).cast("int")).withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    shards = units.groupBy("_source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("draws"))
    return planned.join(shards, ["_source", "block"], "left").select("_source", "block", "blocks", "source_size", "target", "passes", "cut", "draws")


def block() -> Column:
    return F.pmod(F.shiftright("_draw", 20), F.col("blocks")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, levels: int = SHARD_LEVELS,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, draws) for every row of ``docs``.

    ``size`` is the text's number of words and ``taken`` how many words the mix
    takes from it, repeats counted. ``draws`` lists each copy's pass, shard and
    position, a random number to sort the shard by. A null source is a source of
    its own; a null text has no words and costs nothing. Equal rows fare alike.
    Other columns are left aside.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    sized = materialize(_placed(docs, "doc_id", "source", "text").select("doc_id", "source", "_source", "_draw", word_count(F.col("text")).alias("size")))
    plan = materialize(mixing_plan(sized, weights, most_repeats, levels))
    blocks = plan.groupBy("_source").agg(F.first("blocks").alias("blocks"))
    joined = sized.join(blocks, "_source").withColumn("block", block()).join(plan.drop("blocks"), ["_source", "block"])
    extra = F.coalesce(F.col("_draw") <= F.col("cut"), F.lit(False))
    copies = F.filter(F.coalesce("draws", F.array().cast("array<struct<pass:int,shard:int>>")), lambda d: (d["pass"] < F.col("passes")) | extra)
    return joined.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"),
        F.transform("copies", lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"), F.xxhash64("_draw", d["pass"]).alias("position"))).alias("draws"))


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document, and the shards its copies go to."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("source")
