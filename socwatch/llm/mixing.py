"""Mixing sources to target weights by Sainte-Lague apportionment.

The words to take are counted in blocks of equal size.  Blocks go to sources
one at a time, always to the source whose target divided by 1, 3, 5, ... for
its blocks so far is highest.  A source's blocks are shared in the same way
among its shards.  In each shard, documents stand in an order drawn from a
seed and are cut into blocks; the shard's quota takes blocks in that order and
starts over at the end, so a small source can be repeated.

Only the last few blocks of each party need comparing: all others are certain
from the size of its share, so nothing here has a row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socwatch.llm.texts import WORD_PATTERN
from socwatch.runtime import materialize

#: A document may be taken so many times.
MOST_TIMES = 3
#: Small blocks let small sources come near their targets; blocks are counted, not listed, so they cost nothing.
BLOCK_WORDS = 16
SEED = 17
#: A table of at most so many sources is sent to every task; a larger one is joined by a shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: source, source_size, documents and target.

    ``sizes`` has source and size.  Sources in code-point order, null last,
    get the weights in turn and share the sum of all sizes by weight.  A
    target stops at MOST_TIMES its source's size; the excess is shared among
    the others.  That is, every target is ``min(limit, level * weight)`` at the
    one level where targets add up, found from running sums over the sources
    in order of limit / weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    cycle = F.array(*map(F.lit, weights))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    totals = totals.withColumn("weight", cycle[place % len(weights)]).withColumn("limit", MOST_TIMES * F.col("source_size"))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    return (
        totals.withColumn("stopped", F.sum("limit").over(filled) - F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("stopped")) / F.col("weight_left"))
        # the first source that need not stop has the right level; those after it show lower ones
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", "documents", F.least(F.col("limit").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def apportion(parties: DataFrame, group: list[str], name: str, share: str, blocks: str) -> DataFrame:
    """Add ``quota``: the share of each party in the ``blocks`` (a column, equal within a group) of its group.

    With m parties and N blocks, rounding every share at a divisor of
    total / (N - m / 2) gives out N or fewer, and at total / (N + m / 2) N or
    more.  The blocks between the two, 2m at most, are ranked by their quotients.
    """
    within = Window.partitionBy(*group)
    half, total = F.count("*").over(within) / 2, F.sum(share).over(within)

    def rounded(n: Column) -> Column:
        return F.when((n > 0) & (total > 0), F.floor(F.col(share) * n / total + 0.5)).otherwise(0).cast("long")

    bounds = parties.withColumn("_sure", rounded(F.col(blocks) - half)).withColumn("_most", rounded(F.col(blocks) + half))
    between = F.when(F.col("_most") > F.col("_sure"), F.sequence("_sure", F.col("_most") - 1))
    open_blocks = bounds.withColumn("_open", F.col(blocks) - F.sum("_sure").over(within)).withColumn("_block", F.explode_outer(between))
    quotient = F.col(share) / (2 * F.col("_block") + 1)
    place = F.row_number().over(within.orderBy(F.desc_nulls_last(quotient), F.asc_nulls_last(name), "_block"))
    won = (F.col("_block").isNotNull() & (place <= F.col("_open"))).cast("long")
    rest = [F.first(c).alias(c) for c in parties.columns if c not in (*group, name)]
    return open_blocks.withColumn("_won", won).groupBy(*group, name).agg(*rest, (F.first("_sure") + F.sum("_won")).alias("quota"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = SEED) -> DataFrame:
    """Add size, source_size, target and taken to ``documents`` (doc_id, source, text and any others).

    ``size`` is the text's number of words (null text: 0) and ``taken`` how
    many of them the mix takes: whole passes over the text, then its first
    words.  A document without words is never taken.  Columns of those four
    names are replaced.  Each source is dealt over about as many shards as a
    shard has documents, so neither the list of shards nor a shard grows large.
    """
    sized = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"))
    targets = source_targets(sized.select("source", "size"), weights)
    whole = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = apportion(targets.withColumn("_all", F.lit(0)).withColumn("_blocks", whole), ["_all"], "source", "target", "_blocks")
    sources = materialize(
        sources.select(
            _key(F.col("source")).alias("_key"), "source_size", "target", F.col("quota").alias("_source_quota"),
            F.ceil(F.sqrt("documents")).alias("_shards"),
        )
    )
    few = sources.count() <= BROADCAST_SOURCES
    place = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (
        sized.drop("source_size", "target", "taken")
        .withColumn("_key", _key(F.col("source")))
        .join(F.broadcast(sources) if few else sources, "_key")
        .withColumn("_shard", F.pmod(place, "_shards"))
    )
    shards = dealt.groupBy("_key", "_shard").agg(F.sum("size").alias("_shard_size"), F.first("_source_quota").alias("_source_quota"))
    quotas = apportion(shards, ["_key"], "_shard", "_shard_size", "_source_quota").select("_key", "_shard", "_shard_size", F.col("quota").alias("_quota"))
    in_order = Window.partitionBy("_key", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    words = F.least(F.col("_quota") * BLOCK_WORDS, MOST_TIMES * F.col("_shard_size"))
    passes = F.floor(words / F.greatest("_shard_size", F.lit(1)))
    last_pass = words - passes * F.col("_shard_size") - F.col("_before")
    return (
        dealt.withColumn("_before", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(quotas, ["_key", "_shard"])
        .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", last_pass))).cast("long"))
        .select(*(c for c in documents.columns if c not in ADDED), *ADDED)
    )


ADDED = ("size", "source_size", "target", "taken")


def _key(source: Column) -> Column:
    """A source as a value that joins match even for null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = SEED) -> DataFrame:
    """The mix itself: a row for each time a text is taken, with the columns of ``documents``.

    Texts stay whole.  Where the mix ends within texts of a source, one a shard at
    most, those of which it takes the largest part are taken whole, as long as
    that brings the source nearer to the words it should have, and the others not.
    """
    own = documents.withColumns({f"_own_{c}": F.col(c) for c in ADDED if c in documents.columns})
    taken = mix(own, weights, seed).filter("taken > 0").withColumn("_part", F.col("taken") % F.col("size"))
    ended = F.col("_part") > 0
    # whole texts need no comparing, so each is a group of its own
    ends = Window.partitionBy(_key(F.col("source")), ended, F.when(~ended, F.xxhash64("doc_id")))
    in_order = ends.orderBy(F.desc(F.col("_part") / F.col("size")), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    nearer = F.sum("size").over(in_order) - F.col("size") / 2 <= F.sum("_part").over(ends)
    times = (F.floor(F.col("taken") / F.col("size")) + (ended & F.col("_nearer")).cast("long")).cast("int")
    rows = taken.withColumn("_nearer", nearer).withColumn("_times", times).filter("_times > 0")
    rows = rows.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return rows.select(*(F.col(f"_own_{c}" if c in ADDED else c).alias(c) for c in documents.columns))
