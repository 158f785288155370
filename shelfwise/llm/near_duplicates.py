"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles.  Its sketch has a fixed number of
coordinates.  In each round every shingle is thrown into one hashed bin, and a
bin keeps the smallest value of the first round that reached it.  The last
rounds throw all shingles into one given bin each, so that no coordinate stays
empty.  Two sketches agree in each coordinate with a probability equal to the
similarity of the sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import map_batches, saved
from shelfwise.llm.components import connected_components
from shelfwise.llm.words import STEP, mixed, pieces, raw_bytes, word_hashes

#: Coordinates of a sketch, and how they are cut into bands: two documents of
#: similarity 0.8 miss all bands with a probability of 5e-5, of 0.85 with 4e-7.
BINS, BAND_ROWS = 128, 5
BANDS = BINS // BAND_ROWS
#: Size classes of sets for each factor of e; a class spans about 2 %.
CLASSES = 50
BIN_BITS, ROUND_BITS = np.uint64(7), np.uint64(7)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than ``width`` has its whole word sequence as its one
    shingle; one without words has none.
    """
    data, offsets = raw_bytes(texts)
    found: list[np.ndarray] = []
    for first, end in pieces(offsets):
        bounds = offsets[first : end + 1]
        words, starts = word_hashes(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            rolled = mixed(rolled * STEP + words[i : len(words) - width + 1 + i])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= width:
                own = np.sort(rolled[a : b - width + 1])
                found.append(own[np.append(True, own[1:] != own[:-1])])
            elif b > a:
                short = np.zeros(1, np.uint64)
                for word in words[a:b]:
                    short = mixed(short * STEP + word)
                found.append(short + np.uint64(b - a))
            else:
                found.append(np.empty(0, np.uint64))
    return found


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a set that isn't empty."""
    coordinates, full, done = np.zeros(BINS, np.uint64), np.zeros(BINS, bool), 0
    while done < BINS and not full.all():
        rounds = np.arange(done, min(BINS, done + max(1, -(-8 * BINS // len(shingles)))), dtype=np.uint64)
        thrown = mixed(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * STEP)
        # the bin, then the round, then the value: the first of a bin is its coordinate
        value = (thrown << BIN_BITS) >> (BIN_BITS + ROUND_BITS)
        keys = np.sort(((thrown >> np.uint64(57)) << np.uint64(57) | rounds[:, None] << np.uint64(50) | value).ravel())
        bins = (keys >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        first = first[~full[bins[first]]]
        coordinates[bins[first]], full[bins[first]] = keys[first], True
        done += len(rounds)
    empty = np.flatnonzero(~full)
    if len(empty):
        last = (empty + BINS + 1).astype(np.uint64) * STEP
        coordinates[empty] = mixed(shingles[None, :] + last[:, None]).min(axis=1)
    return coordinates


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of a sketch; the band's number is part of it."""
    rows = coordinates[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys * STEP + rows[:, i])
    return keys


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``content`` (a digest of the shingle set) and ``bands``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), width)
        bands = [band_keys(sketch(own)).astype(np.int64) if len(own) else [] for own in sets]
        content = [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets]
        columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "content", "bands"])

    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type)])
    schema = schema.add("n_shingles", T.LongType()).add("content", T.BinaryType()).add("bands", T.ArrayType(T.LongType()))
    return map_batches(docs.select("doc_id", "text"), work, schema)


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents whose full shingle sets share ``percent`` of their union."""
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for one, other in zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width), strict=True):
            joined = np.sort(np.concatenate([one, other]))
            shared = int((joined[1:] == joined[:-1]).sum())
            keep.append(100 * shared >= percent * (len(one) + len(other) - shared) > 0)
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(both, work, both.select("a", "b").schema)


def size_class(size: Column) -> Column:
    """A number for sets of nearly equal size; small sets have one for each size."""
    return F.floor(F.log(F.greatest(size, F.lit(1)).cast("double")) * CLASSES).cast("int")


def with_partner_sizes(starts: DataFrame, percent: int) -> DataFrame:
    """Shingles at a ``place`` of a set of ``n``, once for each size class that a similar partner may have there.

    A partner of size m shares at least percent * (n + m) / (100 + percent) shingles,
    and no more than are left of n from the place on.
    """
    left = F.col("n") - F.col("place")
    least, most = F.ceil(F.col("n") * percent / 100), F.floor(left * (100 + percent) / percent) - F.col("n")
    fitting = F.sequence(size_class(least), size_class(most))
    return starts.where(most >= least).withColumns({"size": size_class(F.col("n")), "partner": F.explode(fitting)})


def rare_starts(rows: DataFrame, percent: int) -> DataFrame:
    """The rare shingles of each document through which it can meet another, with their ``place`` and its ``n`` shingles.

    ``rows`` has ``doc``, ``own``, ``apart`` and ``shingle``.  Most rare shingles stand in one
    document only, or in documents that are not compared.  They count for the places of
    the others, but are left out.
    """
    meets = F.bool_or("apart") & (F.min("own") != F.max("own"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("docs"), meets.alias("meets"))
    ordered = (
        rows.join(counts, "shingle").groupBy("doc", "own", "apart")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle", "meets"))).alias("all")).withColumn("n", F.size("all"))
    )
    start = F.slice("all", 1, F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1)
    starts = ordered.select("doc", "own", "apart", "n", F.posexplode(start).alias("place", "found")).where("found.meets")
    return starts.select("doc", "own", "apart", "n", "place", "found.shingle")


def rare_shingle_pairs(placed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of documents of different components that may still be similar.

    ``placed`` has ``doc``, its component ``own`` and whether it stands ``apart``
    from its group; one of a pair does.  If the shingles of all documents are put
    in one order, rare ones first, then the first shingle that two similar
    documents share stands near the start of both: before it come only shingles
    that the other lacks, and those are few.  So only the starts are joined, and
    documents that differ from all others in many places meet none.

    The later a shared shingle stands, the smaller a similar partner must be.  So each
    shingle is joined only with those of documents of a fitting size, and texts from one
    template that differ in too many places don't meet at the parts they share.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), width)
        rows = pa.array(np.repeat(np.arange(len(sets)), [len(own) for own in sets]))
        shingles = pa.array(np.concatenate(sets).astype(np.int64))
        return pa.RecordBatch.from_arrays([*(batch.column(name).take(rows) for name in ("doc", "own", "apart")), shingles], names=["doc", "own", "apart", "shingle"])

    named = placed.join(texts.withColumnRenamed("doc_id", "doc"), "doc").select("doc", "own", "apart", "text")
    schema = T.StructType([*named.schema.fields[:3], T.StructField("shingle", T.LongType())])
    rows = saved(map_batches(named, work, schema), "shingles")
    starts = saved(rare_starts(rows, percent), "rare-shingles")
    sized = with_partner_sizes(starts, percent)
    other = sized.where("apart").select(
        "shingle", F.col("size").alias("partner"), F.col("partner").alias("size"), *[F.col(name).alias(f"{name}_b") for name in ("doc", "own", "n", "place")])
    shared = F.ceil(percent * (F.col("n") + F.col("n_b")) / (100 + percent))  # at least, by similar documents
    near = (F.col("own") != F.col("own_b")) & (F.col("place") <= F.col("n") - shared) & (F.col("place_b") <= F.col("n_b") - shared)
    met = sized.join(other, ["shingle", "size", "partner"]).where(near)
    return met.select(F.least("doc", "doc_b").alias("a"), F.greatest("doc", "doc_b").alias("b")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks the document that bears it.  A document
    without words is linked with nothing.  Rows that repeat a ``doc_id`` count as
    one document; a NULL ``doc_id`` is linked with nothing and kept.

    Copies of one set are linked through their smallest id, and only that one
    goes on.  In every band's group, each member is first compared with the member
    that meets most others.  Members that are still in another component are then
    compared with the documents that share a rare shingle with them.  So a large
    group of near copies costs about one comparison a member, and no candidate
    pair is left out.
    """
    known = saved(sketch_documents(docs, width), "sketches")
    filled = known.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("content").agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands"))
    classes = saved(classes, "classes")
    copies = filled.join(classes.select("content", "a"), "content").where("doc_id != a").select("a", F.col("doc_id").alias("b"))

    members = classes.select(F.col("a").alias("doc"), F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(members.join(sizes, "band"), "members")
    met = members.groupBy("doc").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "doc").groupBy("band").agg(F.max(F.struct("met", "doc"))["doc"].alias("hub"))
    members = saved(members.join(hubs, "band").select("doc", "hub").distinct(), "hubs")
    named = members.select(F.col("doc").alias("doc_id")).distinct().hint("merge")  # they grow with the documents
    texts = docs.select("doc_id", "text").join(named, "doc_id", "left_semi")
    texts = saved(texts, "candidates")
    links = copies.union(verified(members.where("doc != hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")), texts, width, percent))
    links = saved(links, "links")
    found = connected_components(links)

    of = found.select(F.col("node").alias("doc"), "component")
    main = found.select(F.col("node").alias("hub"), F.col("component").alias("main"))
    placed = members.join(of, "doc", "left").join(main, "hub", "left").select(
        "doc", "hub", F.coalesce("component", "doc").alias("own"), F.coalesce("main", "hub").alias("main")
    )
    apart = saved(placed.withColumn("apart", F.col("own") != F.col("main")), "placed")
    open_hubs = apart.where("apart").select("hub").distinct()
    unsettled = apart.join(open_hubs, "hub", "left_semi").groupBy("doc", "own").agg(F.bool_or("apart").alias("apart"))
    rest = saved(rare_shingle_pairs(unsettled, texts, width, percent), "rest")
    late = saved(verified(rest, texts, width, percent), "links")
    if not late.isEmpty():
        found = connected_components(links.union(late))

    component = F.coalesce("component", "doc_id")
    return known.join(found, known["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
