"""Mixing the sources of a corpus to target weights.

Each source is cut into BLOCKS blocks by a hash of its documents, and the
mix is drawn in whole blocks: as many complete passes over a source as its
target allows, then one pass over a random part of its blocks.  The drawn
blocks are dealt out to output shards by a splitting tree: the number of
blocks from every source (its quota) is divided at random, but exactly,
between the two halves of the shards, then within each half, down to single
shards.  The shares follow the multivariate hypergeometric distribution, as
if all drawn blocks had been shuffled together, though only numbers are
handled.  Each shard then takes its quota from the source's permuted blocks
and orders its own documents at random.

All steps are DataFrame expressions.  Work on documents is one aggregation
to block sizes and one join; everything between has at most BLOCKS rows a
source.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import numbered, save

BLOCKS = 1024
# Random orders of a source's blocks that are tried for its last pass.
ORDERS = 64


def word_count(text: str = "text") -> Column:
    """Number of words between blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_passes: int, weights: tuple[int, ...]) -> DataFrame:
    """Add ``number`` and ``target`` to one row per ``source`` with its ``source_size``.

    The sources share ``share`` times the total size in proportion to
    ``weights``, dealt out in order of the source name (null last) and
    repeated.  None gets more than ``max_passes`` times its size; what it
    cannot take goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.lit(float(max_passes)) * F.col("source_size")
    # Sources in the order in which they reach their limit as the level (size per weight) rises.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("number", number).withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .drop("weight", "limit", "level"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide block quotas among shards: rows ``number, shard, first, last``.

    ``quotas`` has ``number`` (1, 2, ... without gaps) and ``quota``.  Blocks
    ``first`` to ``last`` of a source's permuted blocks belong to ``shard``.
    Shard totals differ by one block for each level of the tree at most.
    """
    chance = "(xxhash64({0}, shard, shards, i, j) & 9007199254740991) / 9007199254740992D"
    # Walk over the node's blocks source by source and send each to the left half with the
    # probability (places left there) / (blocks still to come): an exact random subset.
    left = f"""aggregate(sequence(1, size(quotas)),
        named_struct('places', total * (shards div 2) div shards, 'rest', total, 'taken', cast(array() as array<bigint>)),
        (a, i) -> aggregate(
            if(quotas[i - 1] = 0, cast(array() as array<bigint>), sequence(1L, quotas[i - 1])),
            named_struct('places', a.places, 'rest', a.rest, 'n', 0L),
            (b, j) -> if({chance.format(seed)} * b.rest < b.places,
                named_struct('places', b.places - 1, 'rest', b.rest - 1, 'n', b.n + 1),
                named_struct('places', b.places, 'rest', b.rest - 1, 'n', b.n)),
            b -> named_struct('places', b.places, 'rest', b.rest, 'taken', concat(a.taken, array(b.n)))),
        a -> a.taken)"""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("number", "quota"))).alias("q")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), F.expr("transform(q, x -> x.quota)").alias("quotas"))
    for _ in range(ceil(log2(shards))):
        nodes = (nodes.where("size(quotas) > 0")
                 .withColumn("total", F.expr("aggregate(quotas, 0L, (a, q) -> a + q)"))
                 .withColumn("left", F.expr(left))
                 .selectExpr("""inline(filter(array(
                     named_struct('shard', shard, 'shards', cast(shards div 2 as int), 'quotas', left),
                     named_struct('shard', cast(shard + shards div 2 as int), 'shards', cast(shards - shards div 2 as int),
                                  'quotas', zip_with(quotas, left, (q, l) -> q - l))), n -> n.shards > 0))"""))
    upto = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    return (nodes.select("shard", F.posexplode("quotas").alias("number", "quota")).withColumn("number", F.col("number") + 1)
            .withColumn("last", F.sum("quota").over(upto)).withColumn("first", F.col("last") - F.col("quota") + 1)
            .drop("quota"))


def block_of(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BLOCKS)).cast("int")


def draw_blocks(docs: DataFrame, share: float = 1.5, max_passes: int = 2, weights: tuple[int, ...] = (3, 1, 2),
                shards: int = 8, seed: int = 7) -> DataFrame:
    """Decide how often each block is taken and where its copies go.

    ``docs`` has ``source``, ``size`` and a hash ``key`` per document.  The
    result has a row for every block: ``source, block, source_size, target``
    and ``shards``, an array with the output shard of each copy.
    """
    in_order = f"""sort_array(transform(blocks, b -> struct(
        xxhash64({seed}, {{0}}, b.block, source) as draw, b.block as block, b.words as words)))"""
    blocks = docs.groupBy("source", block_of("key", seed).alias("block")).agg(F.sum("size").alias("words"))
    sources = blocks.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("block", "words"))).alias("blocks"))
    chosen = (source_targets(sources, share, max_passes, weights)
              .withColumn("passes", F.least(F.lit(max_passes), F.coalesce(F.expr("cast(try_divide(target, source_size) as int)"), F.lit(0))))
              .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
              # Take permuted blocks as long as they fit into what is left of the target, in the order that leaves least of it.
              # That order is bound to a lambda variable, so that it is found once and not for each block.
              .withColumn("part", F.expr(f"""transform(
                  array(array_min(transform(sequence(1, {ORDERS}), k -> struct(
                      aggregate({in_order.format("k")}, rest, (a, b) -> if(b.words <= a, a - b.words, a)) as left, k as number))).number),
                  o -> aggregate({in_order.format("o")}, named_struct('left', rest, 'blocks', cast(array() as array<int>)),
                      (a, b) -> if(b.words <= a.left and passes < {max_passes},
                          named_struct('left', a.left - b.words, 'blocks', concat(a.blocks, array(b.block))), a)))[0]"""))
              # One more block, if some other block would end nearer to the target.
              .withColumn("next", F.expr("""array_min(transform(filter(blocks, b -> not array_contains(part.blocks, b.block)),
                  b -> named_struct('miss', abs(b.words - part.left), 'block', b.block)))"""))
              .withColumn("part", F.expr("if(next.miss < part.left, concat(part.blocks, array(next.block)), part.blocks)")))
    rows = chosen.select("source", "number", "source_size", "target", "passes", "part", F.explode("blocks.block").alias("block"))
    copies = F.col("passes") + F.array_contains("part", F.col("block")).cast("int")
    # Read three times below.
    rows = save(rows.select("source", "number", "source_size", "target", "block", copies.alias("copies")), "drawn-blocks")
    drawn = (rows.where("copies > 0").select("number", "block", F.explode(F.expr("sequence(1, copies)")).alias("pass"))
             .withColumn("place", F.row_number().over(Window.partitionBy("number").orderBy(
                 "pass", F.xxhash64(F.lit(seed), "pass", "block"), "block"))))
    quotas = rows.groupBy("number").agg(F.sum("copies").cast("long").alias("quota"))
    dealt = (drawn.join(split_quotas(quotas, shards, seed), "number").where("place between first and last")
             .groupBy("number", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    return (rows.join(dealt, ["number", "block"], "left")
            .select("source", "block", "source_size", "target",
                    F.coalesce("shards", F.expr("cast(array() as array<int>)")).alias("shards")))


def mix(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id", seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for every time a document is taken.

    Sizes are words.  ``mix_shard`` is the copy's output shard, and within a
    task rows stand in random order.  The same rows give the same mix on
    every run.  Null sources are one source, null texts have no words, and
    an empty table stays empty.  ``options`` are those of ``draw_blocks``.
    """
    own, names = numbered(docs)
    keyed = own.select("*", F.col(names[source]).alias("source"), word_count(names[text]).alias("size"),
                       F.xxhash64(names[doc_id], names[text]).alias("key"))
    blocks = draw_blocks(keyed.select("source", "size", "key"), seed=seed, **options)
    blocks = blocks.select(F.col("source").alias("from"), F.col("block").alias("in"), "shards")
    joined = keyed.join(blocks, F.col("source").eqNullSafe(F.col("from")) & (block_of("key", seed) == F.col("in")))
    copies = joined.select(*names.values(), "key", F.posexplode("shards").alias("copy", "mix_shard"))
    return (copies.sortWithinPartitions("mix_shard", F.xxhash64(F.lit(seed), "copy", "key"))
            .select(*[F.col(names[c]).alias(c) for c in docs.columns if c != "mix_shard"], "mix_shard"))
