"""Mix sources of documents to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus and is dealt out in blocks of equal size.
Each source gets the number of blocks that the highest quotients
``target / (2k + 1)`` give it.  Its documents lie on a line in seeded order;
whole rounds of the line come first, then a run of blocks from a seeded start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Words in a block, and documents of a source that are put in order by one task, about.
BLOCK_WORDS, SHARD_DOCS = 64, 10_000


def word_count(text: str) -> Column:
    """Words between ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``number``, 0, 1, ... in the given order, without sorting in one task."""
    placed = stored(
        df.orderBy(*order).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "numbered",
    )
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), "part").select(
        *df.columns, (F.col("at") - F.col("first") + F.col("before")).alias("number")
    )


def source_targets(sources: DataFrame, weights: Sequence[int], repeats: int) -> DataFrame:
    """Add ``weight`` and ``target`` to the rows (source, source_size).

    Sources by code point, null last, take the weights in turn.  Together they
    get as many words as there are; a target stops at ``repeats`` times its
    source's size, and the excess goes to the others by weight.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int") + 1)
    ranked = stored(
        numbered(sources, F.col("source").asc_nulls_last()).select("*", turn.alias("weight")), "sources"
    )
    most, level, before = repeats * F.col("source_size"), 0.0, -1.0
    while level > before:
        full = most <= F.lit(level) * F.col("weight")
        total, capped, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        before, level = level, ((total - (capped or 0)) / open_weight if open_weight else level)
    target = F.least(most.cast("double"), F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", "number", target.alias("target"))


def apportion(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Add ``blocks``, the seats of each source by highest quotients.

    Bounds on the divisor fix all but about two seats a source; only those
    last ones are ranked by quotient (ties: earlier source first).
    """
    n, total = targets.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    seats = int(total // block)
    if not seats:
        return targets.withColumn("blocks", F.lit(0).cast("long"))
    share = F.col("target") / total
    least = F.floor(share * max(seats - n / 2, 0) + 0.5)
    most = F.ceil(share * (seats + n / 2) + 0.5)
    bounds = targets.select("*", F.greatest(least - 1, F.lit(0)).alias("least"), most.alias("most"))
    left = seats - bounds.agg(F.sum("least")).first()[0]
    last = bounds.where("target > 0 AND most > least").select(
        F.col("number").alias("winner"), "target", F.explode(F.expr("sequence(least, most - 1)")).alias("k")
    )
    quotient = F.col("target") / (2 * F.col("k") + 1)
    won = numbered(last.select("winner", quotient.alias("quotient")), F.desc("quotient"), F.asc("winner"))
    won = won.where(F.col("number") < left).groupBy("winner").agg(F.count("*").alias("more"))
    blocks = F.col("least") + F.coalesce("more", F.lit(0))
    return bounds.join(won, F.col("number") == F.col("winner"), "left").select(
        *targets.columns, blocks.cast("long").alias("blocks")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
    block: int = BLOCK_WORDS,
    shard_docs: int = SHARD_DOCS,
) -> DataFrame:
    """Rows (id, size, source_size, target, taken, source, shard, key), one for each document.

    ``taken`` is the number of the document's words in the mix, repeats
    counted: 0 leaves it out, twice its size takes it two times.  A null text
    has no words; null is a source of its own; repeated rows count as
    documents of their own.  The same rows and seed give the same mix.  A
    source's documents lie on its line by (``shard``, ``key``).
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), key.alias("key")
        ),
        "sizes",
    )
    shards = sized.count() // shard_docs + 1
    sized = sized.withColumn("shard", F.pmod("key", F.lit(shards)))

    cells = stored(sized.groupBy("source", "shard").agg(F.sum("size").alias("cell")), "cells")
    sources = cells.groupBy("source").agg(F.sum("cell").alias("source_size"))
    quotas = apportion(source_targets(sources, weights, repeats), block)
    words = F.least(F.col("blocks") * block, repeats * F.col("source_size"))
    start = F.pmod(F.xxhash64(F.lit(seed), "q.source"), F.greatest(F.ceil(F.col("source_size") / block), F.lit(1))) * block
    before = Window.partitionBy("c.source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    plan = cells.alias("c").join(quotas.alias("q"), F.col("c.source").eqNullSafe(F.col("q.source"))).select(
        F.col("c.source").alias("of"),
        F.col("shard").alias("part"),
        "source_size",
        "target",
        F.coalesce(F.sum("cell").over(before), F.lit(0)).alias("offset"),
        words.alias("words"),
        start.alias("start"),
    )

    line = Window.partitionBy("source", "shard").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.select("*", F.sum("size").over(line).alias("upto"))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    end = F.col("offset") + F.col("upto")
    run_end = F.col("start") + F.col("words") - rounds * F.col("source_size")

    def shared(shift: Column) -> Column:
        """Words of the document, moved by ``shift``, inside the run of extra blocks."""
        first = F.greatest(end - F.col("size") + shift, F.col("start"))
        return F.greatest(F.least(end + shift, run_end) - first, F.lit(0))

    taken = rounds * F.col("size") + shared(F.lit(0)) + shared(F.col("source_size"))
    return placed.select("id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "shard", "key")


def mixed(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs``, all columns, as often as ``mix`` takes them.

    A document counts as taken to the nearest whole number of times.  What is
    taken forms a few stretches of each source's line, so the documents are
    matched with those and not with a row each; texts without words go the way
    of their neighbours.
    """
    plan = stored(mix(docs, seed=seed, id_col=id_col, source_col=source_col, **options), "mix").where("size > 0")
    line = Window.partitionBy("source", "shard").orderBy("key", "id", "size")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = plan.select("source", "shard", "key", "id", "size", times.alias("times"))
    plan = plan.select("*", F.lag("times").over(line).alias("last")).where("last IS NULL OR last <> times")
    stretches = stored(
        plan.select(
            F.col("source").alias("of"),
            F.col("shard").alias("part"),
            F.when(F.col("last").isNotNull(), F.col("key")).alias("first"),
            F.lead("key").over(line).alias("end"),
            "times",
        ),
        "stretches",
    )
    shards = docs.count() // options.get("shard_docs", SHARD_DOCS) + 1
    stretches = stretches.where("times > 0")
    key = F.xxhash64(F.lit(seed), docs[id_col])
    inside = F.coalesce(key >= stretches["first"], F.lit(True)) & F.coalesce(key < stretches["end"], F.lit(True))
    place = docs[source_col].eqNullSafe(stretches["of"]) & (F.pmod(key, F.lit(shards)) == stretches["part"])
    # A name that no column of the documents can have.
    turn = "_".join([*docs.columns, "turn"])
    times = F.explode(F.sequence(F.lit(1), stretches["times"])).alias(turn)
    return docs.join(stretches, place & inside).select(*(docs[c] for c in docs.columns), times).drop(turn)
