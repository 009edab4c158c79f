"""Near-duplicate documents: a Jaccard join on word n-grams through MinHash bands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, spanning_links
from ledgerflow.llm.shingles import mixed, shingle_sets
from ledgerflow.llm.tasks import slices, texts, whole_row
from ledgerflow.session import checkpoint_root, work_dir
from ledgerflow.udf import ship_by_value


def choose_bands(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band for which a pair at ``similarity`` shares a band with ``recall``.

    The most rows are taken that ``hashes`` MinHash values allow, since more rows let
    fewer dissimilar pairs through.
    """
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        chance = similarity ** rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > hashes:
            break
        best = bands, rows
    return best


def band_hashes(sets: list[np.ndarray], bands: int, rows: int, seed: int = 1) -> np.ndarray:
    """One hash per band for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    random = np.random.default_rng(seed).integers(1, 2**63, (2, bands, rows), np.uint64)
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        total = np.full(len(sets), band + 1, np.uint64)
        for row in range(rows):
            scaled = values * (random[0, band, row] | np.uint64(1)) + random[1, band, row]
            scaled ^= scaled >> np.uint64(32)
            total = mixed(total + np.minimum.reduceat(scaled * np.uint64(_ODD), starts))
        out[:, band] = total
    return out


_ODD = 0xE7037ED1A0B428DB
#: Texts of a bucket whose pairs are listed; larger buckets are compared block by block.
LISTED = 16
#: Texts in a block.
BLOCK = 512
#: Texts, and bytes of their n-grams, in a block of a group whose links are counted.
COUNTED, COUNTED_BYTES = 2_048, 16 << 20
LINKS = "a binary, b binary"


def _key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def _bands(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(key, bands) of each text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", 1 << 20)):
            sets = shingle_sets(texts(part, "text"), words)
            filled = [i for i, s in enumerate(sets) if len(s)]
            if filled:
                found = band_hashes([sets[i] for i in filled], bands, rows).view(np.int64)
                listed = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), bands)
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(filled)), listed.cast(pa.list_(pa.int64()))],
                    ["key", "bands"])

    return docs.select(_key().alias("key"), "text").mapInArrow(run, "key binary, bands array<long>")


def _shingles(texts_by_key: DataFrame, words: int) -> DataFrame:
    """(key, grams): each text's sorted shingle set as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", 1 << 20)):
            sets = [s.tobytes() for s in shingle_sets(texts(part, "text"), words)]
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(sets, pa.binary())],
                                             ["key", "grams"])

    return texts_by_key.select("key", "text").mapInArrow(run, "key binary, grams binary")


def _verified(pairs: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least this Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "grams_a", 8 << 20)):
            keep = []
            for left, right in zip(part["grams_a"], part["grams_b"], strict=True):
                x = np.frombuffer(left.as_buffer(), np.uint64)
                y = np.frombuffer(right.as_buffer(), np.uint64)
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                at = np.searchsorted(x, y)
                same = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(same >= similarity * (len(x) + len(y) - same))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(grams.select(F.col("key").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(grams.select(F.col("key").alias("b"), F.col("grams").alias("grams_b")), "b")
            .select("a", "b", "grams_a", "grams_b").mapInArrow(run, LINKS))


def _overlaps(guests: list[np.ndarray], hosts: list[np.ndarray]) -> np.ndarray:
    """How many shingles each guest shares with each host.

    Where both are the same list, a text's overlap with itself is left incomplete.
    """
    def placed(sets: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
        known = vocabulary[places] == values
        return np.repeat(np.arange(len(sets)), [len(x) for x in sets])[known], places[known]

    shared = np.zeros((len(guests), len(hosts)), np.float32)
    left_values, right_values = np.concatenate(guests), np.concatenate(hosts)
    if guests is hosts:
        vocabulary, texts_with = np.unique(left_values, return_counts=True)
        vocabulary = vocabulary[texts_with > 1]
    else:
        vocabulary = np.intersect1d(left_values, right_values)
    if not len(vocabulary):
        return shared
    rows, columns = placed(guests, left_values)
    others, places = (rows, columns) if guests is hosts else placed(hosts, right_values)
    for start in range(0, len(vocabulary), 4_096):
        width = min(4_096, len(vocabulary) - start)
        left = np.zeros((len(guests), width), np.float32)
        own = (columns >= start) & (columns < start + width)
        left[rows[own], columns[own] - start] = 1
        right = left
        if guests is not hosts:
            right = np.zeros((len(hosts), width), np.float32)
            own = (places >= start) & (places < start + width)
            right[others[own], places[own] - start] = 1
        shared += left @ right.T
    return shared


def _met(members: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """Links in large buckets, of texts outside a bucket's main group with all its texts.

    ``members`` has bucket, key, root and main.  Both sides are cut into blocks, and every
    two blocks meet in a task, which passes on a spanning part of the links it finds.
    """
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("hosts"),
        F.ceil(F.count_if(F.expr("root != main")) / BLOCK).cast("int").alias("guests"))
    rows = members.join(sizes, "bucket").join(grams, "key")
    block, every = F.xxhash64("key"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    guests = (rows.where("root != main").withColumn("guest", F.pmod(block, "guests").cast("int"))
              .withColumn("host", every("hosts")).select("bucket", "guest", "host", "key", "grams"))
    hosts = (rows.withColumn("host", F.pmod(block, "hosts").cast("int"))
             .withColumn("guest", every("guests")).select("bucket", "guest", "host", "key", "grams"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(left) and len(right):
            x, y = ([np.frombuffer(g, np.uint64) for g in side["grams"]] for side in (left, right))
            same = _overlaps(x, y)
            total = np.array([len(g) for g in x])[:, None] + np.array([len(g) for g in y])
            hits = same >= similarity * (total - same)
            a, b = left["key"].to_numpy(), right["key"].to_numpy()
            links = [(min(p, q), max(p, q)) for p, q in spanning_links(hits, a, b) if p != q]
        return pd.DataFrame(links, columns=["a", "b"])

    return (guests.groupBy("bucket", "guest", "host")
            .cogroup(hosts.toDF(*hosts.columns).groupBy("bucket", "guest", "host"))
            .applyInPandas(meet, LINKS))


def _near_rows(classes: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """(text_key, near): how many rows have another text that is similar to this one.

    ``classes`` has text_key, group_key and size.  Every two texts of a group are compared
    once.  Groups are cut into blocks; a task holds two blocks at a time and passes on one
    count a text, never the links.  Two texts alone in a group are known to be linked.
    """
    lengths = grams.select(F.col("key").alias("text_key"), F.length("grams").alias("length"))
    groups = classes.join(lengths, "text_key").groupBy("group_key").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("size").alias("rows"),
        F.ceil(F.greatest(F.count(F.lit(1)) / COUNTED, F.sum("length") / COUNTED_BYTES))
        .cast("int").alias("blocks")).where("texts > 1")
    grouped = classes.select("text_key", "group_key", "size").join(groups, "group_key")
    two = grouped.where("texts = 2").select("text_key", (F.col("rows") - F.col("size")).alias("near"))
    own = F.pmod(F.xxhash64("text_key"), "blocks").cast("int")
    meeting = ["group_key", "guest", "host"]
    placed = (grouped.where("texts > 2")
              .join(grams.withColumnRenamed("key", "text_key"), "text_key")
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("group_key", F.least("own", "other").alias("guest"),
                      F.greatest("own", "other").alias("host"), "own", "text_key", "size", "grams")
              .repartition(*meeting).sortWithinPartitions(*meeting))

    def counted(rows: list[tuple]) -> Iterator[tuple[bytes, int]]:
        guest, host = rows[0][1:3]
        sides = [[r for r in rows if r[3] == block] for block in dict.fromkeys((guest, host))]
        if not all(sides):
            return
        sets = [[np.frombuffer(r[6], np.uint64) for r in side] for side in sides]
        same = _overlaps(sets[0], sets[-1])
        total = (np.array([len(x) for x in sets[0]])[:, None]
                 + np.array([len(x) for x in sets[-1]]))
        hits = same >= similarity * (total - same)
        if guest == host:
            np.fill_diagonal(hits, False)
        weights = [np.array([r[5] for r in side], np.int64) for side in sides]
        yield from zip((r[4] for r in sides[0]), (hits @ weights[-1]).tolist(), strict=True)
        if guest != host:
            yield from zip((r[4] for r in sides[1]), (weights[0] @ hits).tolist(), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch, "grams", 8 << 20)
                for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for _, met in groupby(rows, key=lambda row: row[:3]):
            found = list(counted(list(met)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.binary()),
                 pa.array([f[1] for f in found], pa.int64())], ["text_key", "near"])

    more = placed.mapInArrow(run, "text_key binary, near long")
    return two.union(more.groupBy("text_key").agg(F.sum("near").alias("near")))


def _classes(docs: DataFrame, similarity: float, words: int, recall: float
             ) -> tuple[DataFrame, DataFrame]:
    """The group of each distinct text, and the n-grams of texts that may have company.

    Distinct texts that share a MinHash band are candidates.  Each is first compared, on its
    full n-gram set, with one hub of its bucket.  Where a bucket then still holds several
    groups, the texts outside its main group are compared with all others in it.  So no
    link between groups is lost, while a large group needs about one comparison a text.

    Returns (text_key, size, group_id, group_key) and (key, grams).
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = work_dir(spark, "near-texts")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bands, rows = choose_bands(similarity, recall)
    sketches = _bands(docs, words, bands, rows).groupBy("key").agg(F.first("bands").alias("bands"))
    placed = sketches.select("key", F.posexplode("bands").alias("band", "value"))
    shared = placed.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(placed.join(shared, ["band", "value"])
                     .select("key", F.xxhash64("band", "value").alias("bucket"), "n"), "members")
    # The text that edited copies come from shares more bands with them than they do with
    # each other, so the text with the most company makes the best hub.
    company = buckets.groupBy("key").agg(F.sum("n").alias("company"))
    buckets = stored(buckets.drop("n").join(company, "key"), "buckets")
    wanted = buckets.select("key").distinct()
    candidates = (docs.select(_key().alias("key"), "text").join(wanted, "key", "left_semi")
                  .groupBy("key").agg(F.first("text").alias("text")))
    grams = stored(_shingles(candidates, words), "grams")

    # First every text meets the hub of its bucket.
    hubs = buckets.groupBy("bucket").agg(
        F.min(F.struct((-F.col("company")).alias("first"), "key")).alias("hub"))
    pairs = (buckets.join(hubs, "bucket").where("key != hub.key")
             .select(F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b"))
             .distinct())
    links = stored(_verified(pairs, grams, similarity), "hub-links")

    # Then the texts of buckets that still hold several groups meet each other.
    roots = components(links).withColumnRenamed("node", "key")
    grouped = (buckets.drop("company").join(roots, "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    parts = grouped.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    mains = (parts.groupBy("bucket").agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("texts"),
        F.count(F.lit(1)).alias("groups")).where("groups > 1 AND texts > 2")
        .select("bucket", "texts", F.col("main.root").alias("main")))
    grouped = stored(grouped.join(mains, "bucket"), "open")
    small = grouped.where(F.col("texts") <= LISTED).alias("l")
    pairs = (small.join(small.alias("r"), F.expr(
        "l.bucket = r.bucket AND l.key < r.key AND l.root != r.root"))
        .select(F.col("l.key").alias("a"), F.col("r.key").alias("b")).distinct())
    more = _verified(pairs, grams, similarity).union(
        _met(grouped.where(F.col("texts") > LISTED), grams, similarity))
    found = links.union(stored(more, "links")).distinct()

    sizes = docs.select("doc_id", _key().alias("text_key")).groupBy("text_key").agg(
        F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("least"))
    roots = components(found).withColumnRenamed("node", "text_key")
    classes = (sizes.join(roots, "text_key", "left")
               .withColumn("group_key", F.coalesce("root", "text_key")))
    least = classes.groupBy("group_key").agg(F.min("least").alias("group_id"))
    return classes.join(least, "group_key").select(
        "text_key", "size", "group_id", "group_key"), grams


def near_groups(docs: DataFrame, similarity: float = 0.8, words: int = 5,
                recall: float = 0.999) -> DataFrame:
    """Groups documents whose sets of ``words``-word n-grams are at least this similar.

    ``docs`` needs doc_id and text.  Equal texts are one text from the start.  Texts are
    grouped through as few comparisons as that takes; then all texts of a group are
    compared with each other to count their links.

    Returns one row per input row: doc_id, group_id (the smallest doc_id of its group),
    n_links (other rows with the same text, plus the rows of every text similar to it),
    text_key and group_key (hashes that tell texts and groups apart even where ids repeat
    or are missing).  Texts without words form a group only with equal texts.  Null ids
    count as larger than others; a null text is empty.
    """
    classes, grams = _classes(docs, similarity, words, recall)
    path = f"{work_dir(docs.sparkSession, 'near-classes')}/classes"
    classes.write.parquet(path)
    classes = docs.sparkSession.read.parquet(path)
    near = _near_rows(classes, grams, similarity)
    classes = classes.join(near, "text_key", "left").withColumn(
        "n_links", F.col("size") - 1 + F.coalesce("near", F.lit(0)))
    return (docs.select("doc_id", _key().alias("text_key")).join(classes, "text_key")
            .select("doc_id", "group_id", "n_links", "text_key", "group_key"))


def drop_near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The document with the smallest doc_id stays, once even if its row is repeated.
    """
    classes, _ = _classes(docs.select("doc_id", "text"), similarity, words, 0.999)
    stay = (docs.select("doc_id", _key().alias("text_key")).join(classes, "text_key")
            .where(F.col("doc_id").eqNullSafe(F.col("group_id")))
            .groupBy("group_key").agg(F.min(F.struct("text_key", "group_id")).alias("one"))
            .select(F.col("one.text_key").alias("_key"), F.col("one.group_id").alias("_keep")))
    rows = docs.select(whole_row(docs), _key().alias("_key"))
    return (rows.join(stay, "_key").where(F.col("_row.doc_id").eqNullSafe(F.col("_keep")))
            .dropDuplicates(["_key"]).select("_row.*"))


ship_by_value(__name__)
