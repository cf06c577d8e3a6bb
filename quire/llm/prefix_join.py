"""Near-duplicate texts by a grouped prefix join on word shingles.

A text's set holds its distinct five-word shingles, and two texts are linked when
the Jaccard similarity of their sets is 0.75 or more.

*Order.*  Shingles are ordered from rare to frequent over the whole corpus.  Two
linked sets must share one of their first few shingles, their prefixes.  Most
shingles of most texts occur nowhere else, and a text with more than a quarter of
such shingles has no partner, so only the others go on.

*Groups.*  Sets of equal size that share the same shingles with other texts are one
class, and classes of equal size and prefix are one group.  Prefix shingles join
groups, and sizes and positions rule out most pairs.  All members of a class have the
same links to other classes.  They are linked with each other only if the shingles
that each has alone are few enough.

*Verification.*  In a cluster of thousands of near copies nearly all pairs are
links, and only the clusters matter, not all links in them.  So every class is first
compared with the first class of its group, and every group with the first group at
each of its shingles.  After that, only classes that are still in different clusters
are compared, and those are all compared.

Counting works on packed arrays.  A slice of texts sends its shingles to buckets by
hash, and each bucket answers which of them are shared and how frequent they are.
What is frequent within a slice is sent once with its count, so no shingle makes a
bucket large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.sources.landing import land
from quire.llm.texts import SubstringHashes, mix, slices, text_bytes, word_spans
from quire.sources.tables import scan_table

SHINGLE = 5
SIMILAR = 75  # percent
SLICE = 3 << 20
SLICE_TEXTS = 1 << 16
PART = 1 << 18
FREQUENT = 32
BUCKET_BYTES = 12 << 20
LEAST_BUCKET_BITS = 8

_ODD = np.random.default_rng(5).integers(0, 1 << 62, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as 64-bit hashes, with the number of the text of each.

    A text of fewer than ``SHINGLE`` words is one shingle as a whole.
    """
    data, byte_bounds = text_bytes(column)
    starts, ends, bounds = word_spans(data, byte_bounds)
    words = SubstringHashes(data, fold=True).of(starts, ends)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(np.arange(len(words)) + SHINGLE <= bounds[1:][owner]) if len(words) else owner
    hashes = np.zeros(len(at), np.uint64)
    for step, factor in enumerate(_ODD):
        hashes += words[at + step] * factor
    texts = [owner[at]]
    found = [hashes]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        total = np.full(len(short), size, np.uint64)
        for step in range(size):
            total += words[bounds[short] + step] * _ODD[step]
        texts.append(short)
        found.append(total)
    owner, hashes = np.concatenate(texts), mix(np.concatenate(found))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


_SENT = "slice long, bucket int, texts binary, keys binary, common binary, counts binary, about binary"
_ANSWERED = "slice long, bucket int, texts binary, keys binary, classes binary, common binary, common_classes binary, about binary"


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[part.split()[1]])
                                       for values, part in zip(zip(*rows), schema.split(", "))], names)


def _send(batches: Iterator[pa.RecordBatch], bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """For each slice and bucket, the shingles that go there, text by text."""
    number, bucket_shift = TaskContext.get().partitionId() << 32, np.uint64(64 - bucket_bits)
    for batch in slices(batches, limit=SLICE, rows=SLICE_TEXTS):
        shingles, texts, before = [], [], 0
        for part in slices([batch], limit=PART):
            found, owner = shingle_sets(part.column("text"))
            shingles.append(found)
            texts.append(owner + before)
            before += part.num_rows
        found, owner = np.concatenate(shingles), np.concatenate(texts)
        sizes = np.bincount(owner, minlength=before)
        distinct, place, counts = np.unique(found, return_inverse=True, return_counts=True)
        common = counts >= FREQUENT
        apart = common[place]
        about = [batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64), sizes.astype(np.int64),
                 owner[apart], found[apart].view(np.int64)]
        about = np.concatenate([[len(part) for part in about], *about]).astype(np.int64).tobytes()
        found, owner = found[~apart], owner[~apart]
        buckets = (found >> bucket_shift).astype(np.uint32)
        order = np.argsort(buckets, kind="stable")
        found, owner = found[order], owner[order]
        edges = np.arange((1 << bucket_bits) + 1)
        cuts = np.searchsorted(buckets[order], edges)
        distinct, counts = distinct[common], counts[common]
        common_cuts = np.searchsorted(distinct >> bucket_shift, edges.astype(np.uint64))
        bearer = mix(np.array([number], np.uint64))[0] >> bucket_shift
        rows = []
        for bucket in range(1 << bucket_bits):
            own, shared = slice(*cuts[bucket:bucket + 2]), slice(*common_cuts[bucket:bucket + 2])
            bears = bucket == bearer
            if bears or own.start < own.stop or shared.start < shared.stop:
                rows.append((number, bucket, owner[own].astype(np.uint16).tobytes(),
                             found[own].tobytes(), distinct[shared].tobytes(),
                             counts[shared].astype(np.uint32).tobytes(), about if bears else None))
        yield _batch(_SENT, rows)
        number += 1


def _answer(table: pa.Table) -> pa.Table:
    """Which shingles of a bucket are shared by texts, and the class of their frequency."""
    rows = table.to_pylist()
    parts = [np.frombuffer(row["keys"], np.uint64) for row in rows]
    common = [np.frombuffer(row["common"], np.uint64) for row in rows]
    keys = np.concatenate([*parts, *common])
    counts = np.concatenate([np.ones(sum(map(len, parts))), *[np.frombuffer(row["counts"], np.uint32) for row in rows]])
    _, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, counts)[place] if len(keys) else counts
    classes = np.ceil(4 * np.log2(total)).astype(np.uint8)
    cuts = np.cumsum([0, *map(len, parts), *map(len, common)])
    out = []
    for k, row in enumerate(rows):
        own, shared = classes[cuts[k]:cuts[k + 1]], classes[cuts[len(rows) + k]:cuts[len(rows) + k + 1]]
        kept = own > 0
        out.append((row["slice"], row["bucket"],
                    np.frombuffer(row["texts"], np.uint16)[kept].tobytes(), parts[k][kept].tobytes(),
                    own[kept].tobytes(), row["common"], shared.tobytes(), row["about"]))
    return pa.Table.from_batches([_batch(_ANSWERED, out)])


def most_missing(size):
    """How many shingles of a set a linked set can lack."""
    return size - -(-SIMILAR * size // 100)


def _collect(table: pa.Table) -> pa.Table:
    """Put the shared shingles of a slice's texts together, rare ones first."""
    rows = sorted(table.to_pylist(), key=lambda row: row["bucket"])
    about = np.frombuffer(next(row["about"] for row in rows if row["about"]), np.int64)
    doc_ids, sizes, apart, shingles = np.split(about[4:], np.cumsum(about[:3]))

    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(row[name], kind) for row in rows])

    common = joined("common", np.uint64)
    common_classes = joined("common_classes", np.uint8)
    classes = np.append(joined("classes", np.uint8), common_classes[np.searchsorted(common, shingles.view(np.uint64))])
    texts = np.append(joined("texts", np.uint16), apart).astype(np.int64)
    found = np.append(joined("keys", np.uint64).view(np.int64), shingles)
    order = np.lexsort((found, classes, texts))
    bounds = np.searchsorted(texts[order], np.arange(len(doc_ids) + 1))
    packed = found[order]
    fits = (np.diff(bounds) >= sizes - most_missing(sizes)) & (sizes > 0)
    return pa.table({"doc_id": doc_ids, "n_shingles": sizes,
                     "shingles": pa.array([packed[a:b].tobytes() if fine else None
                                           for a, b, fine in zip(bounds, bounds[1:], fits)], pa.binary())})


def shared_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, shingles`` for each row of ``docs`` that has a key.

    ``shingles`` packs those that other texts have too, from rare to frequent, and
    is null where they are too few for any link.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(20, max(LEAST_BUCKET_BITS, int(size // BUCKET_BYTES).bit_length()))
    return (docs.mapInArrow(lambda batches: _send(batches, bucket_bits), _SENT)
            .groupBy("bucket").applyInArrow(_answer, _ANSWERED)
            .groupBy("slice").applyInArrow(_collect, "doc_id long, n_shingles long, shingles binary"))


def _overlap_needed(a: Column, b: Column) -> Column:
    """The least intersection of linked sets of these sizes."""
    return F.ceil(SIMILAR * (a + b) / (100 + SIMILAR))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size_a, size_b, left, right = batch.columns
        both = np.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64),
                                            assume_unique=True)) for x, y in zip(left, right)], np.int64)
        fine = pa.array(100 * both >= SIMILAR * (size_a.to_numpy() + size_b.to_numpy() - both))
        yield pa.RecordBatch.from_arrays([a.filter(fine), b.filter(fine)], ["a", "b"])


def _verified(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    sets = classes.select("first", "n_shingles", "shingles")
    return (pairs.join(sets.toDF("b", "size_b", "right"), "b").join(sets.toDF("a", "size_a", "left"), "a")
            .select("a", "b", "size_a", "size_b", "left", "right").mapInArrow(_linked, "a long, b long"))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each class's prefix: its shared shingles that are early enough to be a first common one."""
    for batch in batches:
        sizes = batch.column("n_shingles").to_numpy()
        shingles = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        alone = sizes - np.array([len(x) for x in shingles])
        prefix = [x[:max(0, most - skipped + 1)] for x, most, skipped in zip(shingles, most_missing(sizes), alone)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone), pa.array(prefix, pa.list_(pa.int64()))],
                                         [*batch.schema.names, "alone", "prefix"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` with a key.

    ``component_id`` is the smallest key that links lead to, the row's own included.
    Null texts and texts without words have no shingles and no links.
    """
    identity = ["n_shingles", "mark", "mark2"]
    texts = land(shared_shingles(docs), "shingles").withColumns(
        {"mark": F.xxhash64("shingles"), "mark2": F.hash("shingles")})
    sets = texts.where("shingles is not null")
    firsts = land(sets.groupBy(*identity).agg(F.min("doc_id").alias("first")), "classes")
    classes = sets.join(firsts.withColumnRenamed("first", "doc_id"), ["doc_id", *identity]).select(
        F.col("doc_id").alias("first"), "n_shingles", "shingles")
    classes = land(classes.mapInArrow(_prefixes, "first long, n_shingles long, shingles binary, alone long, prefix array<long>")
                   .withColumn("group", F.xxhash64("n_shingles", "alone", "prefix")), "sets")

    def postings(members: DataFrame, *keys: str) -> DataFrame:
        grouped = members.groupBy("group", *keys).agg(F.min("first").alias("first"), F.first("n_shingles").alias("size"),
                                                      F.first("alone").alias("alone"), F.first("prefix").alias("prefix"))
        return (grouped.select("group", *keys, "first", "size", "alone", F.posexplode("prefix").alias("at", "shingle"))
                .withColumn("at", F.col("at") + F.col("alone")).drop("alone"))

    # Every class against the first of its group, every group against the first at each shingle.
    heads = classes.groupBy("group").agg(F.min("first").alias("head"))
    within = classes.join(heads, "group").select(F.col("head").alias("a"), F.col("first").alias("b"))
    posted = postings(classes)
    leaders = posted.groupBy("shingle").agg(F.min("first").alias("a"))
    across = posted.join(leaders, "shingle").select("a", F.col("first").alias("b"))
    links = land(_verified(within.unionByName(across).where("a != b").distinct(), classes), "links")
    clusters = connected_components(links)

    # All pairs that are still apart; at each shingle the largest cluster needs no look at itself.
    members = land(classes.join(clusters.withColumnRenamed("node", "first"), "first", "left")
                   .select("group", "first", "n_shingles", "alone", "prefix",
                           F.coalesce("component", "first").alias("cluster")), "members")
    posted = land(postings(members, "cluster"), "postings")
    largest = (posted.groupBy("shingle", "cluster").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "cluster")).alias("top"), F.count("*").alias("clusters"))
               .where("clusters > 1").select("shingle", F.col("top.cluster").alias("largest")))
    mixed = posted.join(largest, "shingle")
    others = mixed.where("cluster != largest").select(
        "shingle", *[F.col(name).alias(f"other_{name}") for name in ("group", "cluster", "size", "at", "largest")])
    needed = _overlap_needed(F.col("size"), F.col("other_size"))
    possible = ((F.col("cluster") != F.col("other_cluster"))
                & ((F.col("cluster") == F.col("other_largest")) | (F.col("cluster") < F.col("other_cluster")))
                & (F.col("at") + needed <= F.col("size")) & (F.col("other_at") + needed <= F.col("other_size"))
                & (100 * F.least("size", "other_size") >= SIMILAR * F.greatest("size", "other_size")))
    pairs = mixed.join(others, "shingle").where(possible).select("group", "cluster", "other_group", "other_cluster").distinct()
    own = members.select("group", "cluster", F.col("first").alias("a"))
    expanded = (pairs.join(own, ["group", "cluster"])
                .join(own.toDF("other_group", "other_cluster", "b"), ["other_group", "other_cluster"]).select("a", "b"))
    more = _verified(expanded, classes)
    named = connected_components(links.unionByName(more))

    # Without a link to another class, members are together only if they are similar enough themselves.
    components = (firsts.join(named.withColumnRenamed("node", "first"), "first", "left")
                  .select(*identity, "first", "component"))
    shared = F.octet_length("shingles") / 8
    alike = 100 * shared >= SIMILAR * (2 * F.col("n_shingles") - shared)
    component = F.coalesce("component", F.when(alike, F.col("first")), "doc_id")
    apart = texts.where("shingles is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (sets.join(components, identity).select("doc_id", "n_shingles", component.alias("component_id"))
            .unionByName(apart))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(scan_table(spark, root, "documents", ["doc_id", "text"]))
