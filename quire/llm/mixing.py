"""Mix sources of documents to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  Among
all rates of at most ``MOST_COPIES`` that give each source its target number of
words, those closest in relative entropy to one copy of everything are wanted.
They have the form ``min(MOST_COPIES, exp(tilt * length))`` with one tilt for
each source, the variable of the convex dual, which Newton steps find.

Documents of one source and length share a rate, so the steps and the rounding
work on counts by source and length, whatever the size of the corpus.  Rounding
carries the broken part of a length's copies on to the next shorter length, and
what is left over at the end is made up with short documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.sources.landing import land
from quire.sources.tables import scan_table

MOST_COPIES = 2
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
HASH_SLOTS = 1 << 14
MAX_STEPS = 60
TOLERANCE = 1e-9

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """Each source's number, size and target in words.

    Sources take ``weights`` in turn, in code-point order with null last, and share
    ``share`` times the words of all.  No target exceeds ``MOST_COPIES`` times its
    source; what is cut off there goes to the others by weight.  So targets are
    ``min(limit, level * weight)``, and the level follows from the sources in the
    order in which they reach their limits.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    full_before = everything.orderBy("fills_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name)).withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * float(MOST_COPIES))
               .withColumn("fills_at", F.col("limit") / F.col("weight")))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full_before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0))
    return (sources.withColumn("level", left / open_weight)
            # The first source that the level does not fill has the right one; later ones only get less.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("number", "source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def _rate(tilt: Column, length: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * length, F.lit(50.0))))


def solve_tilts(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt of each source: ``number, unit, tilt``.

    ``lengths`` holds ``number, size, n``, the documents of each length.  Lengths
    count in units of the source's mean.  A Newton step on the logarithm of the
    words taken that leaves the range known to hold the solution is replaced by
    the middle of that range.
    """
    units = lengths.groupBy("number").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"),
                                          F.min("size").alias("shortest"))
    full = F.lit(math.log(MOST_COPIES)) * F.col("unit") / F.col("shortest")
    state = land(targets.join(units, "number").select(
        "number", "target", "unit", F.lit(None).cast("double").alias("low"), full.alias("high"),
        F.when(F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - TOLERANCE), full)
        .otherwise(0.0).alias("tilt"), F.lit(False).alias("done")), "tilts")
    for _ in range(MAX_STEPS):
        length = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), length)
        words = F.col("n") * F.col("size") * rate
        taken = (lengths.join(state, "number").groupBy(*state.columns)
                 .agg(F.sum(words).alias("words"),
                      F.sum(F.when(rate < MOST_COPIES, words * length).otherwise(0.0)).alias("slope")))
        short = F.col("words") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        middle = (F.coalesce("new_low", F.col("new_high") - 4 * (1 + F.abs("new_high"))) + F.col("new_high")) / 2
        inside = (F.col("step") < F.col("new_high")) & (F.col("new_low").isNull() | (F.col("step") > F.col("new_low")))
        close = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")
        state = land(taken.withColumns({"new_low": low, "new_high": high, "step": step, "done": close})
                     .select("number", "target", "unit", F.col("new_low").alias("low"), F.col("new_high").alias("high"),
                             F.when(close, F.col("tilt")).when(inside, F.col("step")).otherwise(middle).alias("tilt"),
                             "done"), "tilts")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("number", "unit", "tilt")


def copies_by_length(lengths: DataFrame, targets: DataFrame, tilts: DataFrame) -> DataFrame:
    """Whole copies for each source and length: ``number, size, n, copies``."""
    longest_first = Window.partitionBy("number").orderBy(F.desc("size"))
    wanted = F.col("n") * _rate(F.col("tilt"), F.col("size") / F.col("unit"))
    running = F.round(F.sum("wanted").over(longest_first))
    rounded = (lengths.join(tilts, "number").withColumn("wanted", wanted).withColumn("running", running)
               .withColumn("copies", F.col("running") - F.coalesce(F.lag("running").over(longest_first), F.lit(0.0)))
               .withColumn("copies", F.least(F.greatest("copies", F.lit(0.0)), F.col("n") * float(MOST_COPIES)))
               .select("number", "size", "n", "copies"))

    # One length in each doubling range of lengths stands ready to make up the difference.
    choice = F.struct(F.least(F.col("copies"), F.col("n") * MOST_COPIES - F.col("copies")).alias("slack"),
                      (-F.col("size")).alias("order"), "size", "n", "copies")
    spare = (rounded.groupBy("number", F.floor(F.log2("size")).alias("range"))
             .agg(F.max(choice).alias("spare"), F.sum(F.col("size") * F.col("copies")).alias("words"))
             .groupBy("number").agg(F.sum("words").alias("words"), F.collect_list("spare").alias("spares")))
    change = F.expr("""
        aggregate(
            sort_array(transform(spares, s -> struct(s.size, s.n, s.copies)), false),
            struct(target - words as missing, map_from_arrays(array(0L), array(0D)) as changes),
            (held, s) -> struct(
                held.missing - s.size * greatest(-s.copies, least(2D * s.n - s.copies, round(held.missing / s.size))) as missing,
                map_concat(held.changes, map(s.size,
                    greatest(-s.copies, least(2D * s.n - s.copies, round(held.missing / s.size))))) as changes)
        ).changes""".replace("2D", f"{MOST_COPIES}D"))
    changes = targets.join(spare, "number").select("number", change.alias("changes"))
    return (rounded.join(changes, "number")
            .select("number", "size", "n",
                    (F.col("copies") + F.coalesce(F.try_element_at("changes", "size"), F.lit(0.0)))
                    .cast("long").alias("copies")))


def mixed_copies(docs: DataFrame) -> DataFrame:
    """How often each document enters the mix.

    Takes ``doc_id``, ``text`` and ``source``; returns ``doc_id, source, size,
    source_size, target, copies``, one row for each row of ``docs``.  A null text
    has no words; documents without words are kept once, as they take nothing.
    Which documents of one length get the extra copy is settled by a hash of the
    key, so reruns agree.
    """
    sizes = land(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                             .cast("long").alias("size")), "sizes")
    targets = land(source_targets(sizes), "targets")
    numbered = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
                .select("doc_id", "number", sizes["source"], "size", "source_size", "target"))
    worded = numbered.where("size > 0")
    slots = land(worded.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_SLOTS)))
                 .groupBy("number", "size", "slot").agg(F.count("*").alias("n")), "slots")
    lengths = land(slots.groupBy("number", "size").agg(F.sum("n").alias("n")), "lengths")
    copies = copies_by_length(lengths, targets, solve_tilts(lengths, targets))

    earlier = Window.partitionBy("number", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shares = (slots.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
              .join(copies, ["number", "size"]))
    within = Window.partitionBy("number", "size", "slot").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    extra = F.col("before") + F.row_number().over(within) <= F.col("copies") % F.col("n")
    chosen = (worded.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_SLOTS)))
              .join(shares, ["number", "size", "slot"])
              .withColumn("copies", F.floor(F.col("copies") / F.col("n")) + extra.cast("long")))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return chosen.select(columns).unionByName(
        numbered.where("size = 0").withColumn("copies", F.lit(1).cast("long")).select(columns))


def mixed_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text", "source"])
    return mixed_copies(docs).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that share a key are taken equally often.
    """
    copies = (mixed_copies(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
              .select(F.col("doc_id").alias("mixed_id"), F.sequence(F.lit(1).cast("long"), "copies").alias("copy_numbers")))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return taken.withColumn("copy_numbers", F.explode("copy_numbers")).select(*docs.columns)
