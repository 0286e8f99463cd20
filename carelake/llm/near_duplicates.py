"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once. The hash range is cut into
bins, the smallest hash of each bin is the signature, and an empty bin copies the
first filled bin of its own fixed random order of bins (optimal densification).
Groups of signature values make buckets. In a bucket every document is paired only
with the one that shares most buckets with others (a star), which links most groups
with few pairs. Then every two documents of a bucket that are still apart are paired,
unless their sizes or parities show that they differ too much. The parities tell for
each of 512 classes of shingles whether the document has an odd number of them; where two
documents differ in a class, they differ in a shingle at least, so no pair is lost.
Pairs are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm.components import smallest_reachable
from carelake.llm.words import LOWER, PLAIN, Rolling, Splitter, mix, text_blocks
from carelake.session import new_work_dir, ship_code

HASH_BITS = np.uint64(52)
PARITIES = 512
#: Each turn of comparisons has so many times the hubs of all turns before.
HUB_GROWTH = 4


class Shingles:
    """Sets of word shingles, as hashes."""

    def __init__(self, size: int, fold_case: bool):
        self.size = size
        self.splitter = Splitter(LOWER if fold_case else PLAIN)
        self.joiner = Rolling(0xD6E8FEB86659FD93)

    def keys(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct shingles of all documents, sorted: document number, then a 52-bit hash.

        A document with fewer words than a shingle has one shingle, all its words.
        """
        words = self.splitter.words(data, offsets)
        starts, n = words.windows(self.size), words.per_doc()
        short = (n > 0) & (n < self.size)
        first = (np.cumsum(n) - n)[short]
        starts, ends = np.r_[starts, first], np.r_[starts + self.size, first + n[short]]
        keys = self.joiner.stretches(words.hash, starts, ends) >> np.uint64(64 - HASH_BITS)
        keys |= words.doc[starts].astype(np.uint64) << HASH_BITS
        keys.sort()
        return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys


def densified(values: np.ndarray, orders: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Signatures whose empty bins (0) hold the value of the first filled bin in their order."""
    out = values.copy()
    for order in orders[:6]:
        np.copyto(out, values[:, order], where=out == 0)
    for row in np.flatnonzero((out == 0).any(axis=1)):
        filled, empty = np.flatnonzero(values[row]), np.flatnonzero(out[row] == 0)
        out[row, empty] = values[row, filled[ranks[np.ix_(filled, empty)].argmin(axis=0)]]
    return out


def sketches(docs: DataFrame, shingle_words: int, fold_case: bool, bands: int, rows: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, parities, and one bucket per band (none if empty)."""
    bins = bands * rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, rng = Shingles(shingle_words, fold_case), np.random.default_rng(7)
        orders = np.array([rng.permutation(bins) for _ in range(bins)]).T
        ranks = np.argsort(orders, axis=0)
        weights = (rng.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                keys = shingles.keys(data, offsets)
                doc = (keys >> HASH_BITS).astype(np.int64)
                hashes = keys & np.uint64((1 << int(HASH_BITS)) - 1)
                n = np.bincount(doc, minlength=part.num_rows)
                ends = np.cumsum(n)
                whole = []
                for salt in (0x632BE59BD9B4E019, 0x9FB21C651E98DF25):
                    total = np.r_[np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)]
                    whole.append((total[ends] - total[ends - n]).view(np.int64))
                odd = np.bincount(doc * PARITIES + (hashes & np.uint64(PARITIES - 1)).astype(np.int64),
                                  minlength=part.num_rows * PARITIES) & 1
                odd = np.packbits(odd.astype(bool)).view(np.int64)
                odd = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * (PARITIES // 64), odd)
                place = doc * bins + ((hashes * np.uint64(bins)) >> HASH_BITS).astype(np.int64)
                first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else place
                values = np.zeros(part.num_rows * bins, np.uint64)
                values[place[first]] = hashes[first] + np.uint64(1)
                filled = np.flatnonzero(n)
                values = densified(values.reshape(-1, bins)[filled], orders, ranks)
                band = mix((mix(values).reshape(-1, bands, rows) * weights).sum(axis=2, dtype=np.uint64)
                           + np.arange(bands, dtype=np.uint64)).view(np.int64)
                buckets = pa.ListArray.from_arrays(np.r_[0, np.cumsum(n > 0) * bands].astype(np.int32),
                                                   band.reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(n), *map(pa.array, whole), odd, buckets],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "odd", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, odd array<long>, buckets array<long>")


def alike(a: str, b: str, percent: int) -> F.Column:
    """Sets of such sizes can reach the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def may_match(a: str, b: str, percent: int) -> F.Column:
    """Sets with such sizes and parities can reach the similarity: they differ in as many shingles as parities, or more."""
    differ = sum(F.bit_count(F.col(f"{a}odd")[i].bitwiseXOR(F.col(f"{b}odd")[i])) for i in range(PARITIES // 64))
    sizes = F.col(f"{a}n_shingles") + F.col(f"{b}n_shingles")
    return alike(f"{a}n_shingles", f"{b}n_shingles", percent) & (differ * (100 + percent) <= sizes * (100 - percent))


def confirmed(docs: DataFrame, pairs: DataFrame, shingle_words: int, fold_case: bool, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least the given similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle_words, fold_case)
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text_a"):
                left = shingles.keys(data, offsets)
                low = 0
                common, right_n = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for other, data, offsets in text_blocks(part, "text_b"):
                    right = shingles.keys(data, offsets) + (np.uint64(low) << HASH_BITS)
                    to = low + other.num_rows
                    # By document number: the number after a full block's last doesn't fit above the hash.
                    mine = left[slice(*np.searchsorted(left >> HASH_BITS, np.array([low, to], np.uint64)))]
                    both = np.sort(np.r_[mine, right])
                    same = both[1:][both[1:] == both[:-1]]
                    common += np.bincount((same >> HASH_BITS).astype(np.int64), minlength=part.num_rows)
                    right_n += np.bincount((right >> HASH_BITS).astype(np.int64), minlength=part.num_rows)
                    low = to
                union = np.bincount((left >> HASH_BITS).astype(np.int64), minlength=part.num_rows) + right_n - common
                yield part.select(["a", "b"]).filter(pa.array((common * 100 >= union * percent) & (common > 0)))

    texts = docs.select("doc_id", "text")
    return (pairs.select("a", "b").join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80,
                    fold_case: bool = True, bands: int = 40, rows: int = 6) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by near-equal shingle sets.

    component_id is the smallest doc_id that links lead to, the document's own
    included. A null, empty or blank text has no shingles and no links. Rows with
    the same doc_id share their links; a row with a null doc_id has a null component.
    With the default bands and rows, two documents at 80 % similarity share no bucket
    in 5 of a million cases, and more similar ones less often.
    """
    ship_code()
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    sets = kept(sketches(docs, shingle_words, fold_case, bands, rows), "sets")
    # Equal sets are linked as they are; one document stands for them in the buckets.
    equal = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
             .agg(F.min("doc_id").alias("first_id")))
    entries = (sets.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", "n_shingles", F.explode("buckets").alias("bucket")))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = kept(entries.join(shared, "bucket"), "entries")
    mates = entries.groupBy("doc_id").agg(F.sum("size").alias("mates"))
    entries = kept(entries.drop("size").join(mates, "doc_id"), "ranked")

    links = groups = tested = None

    odd = sets.select("doc_id", "n_shingles", "odd").distinct()

    def compare(pairs: DataFrame, name: str) -> None:
        """Confirms pairs that no round before has compared, and joins the groups that they link."""
        nonlocal links, groups, tested
        pairs = pairs.select(F.least("doc_id", "hub_id").alias("a"), F.greatest("doc_id", "hub_id").alias("b")).distinct()
        pairs = kept(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), f"pairs-{name}")
        if pairs.isEmpty():
            return
        tested = pairs if tested is None else tested.union(pairs)
        found = kept(confirmed(docs, pairs, shingle_words, fold_case, similarity_percent), f"links-{name}")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = smallest_reachable(links, "a", "b").withColumnRenamed("node", "doc_id")

    def placed(frame: DataFrame) -> DataFrame:
        if groups is None:
            return frame.withColumn("component", F.col("doc_id"))
        return frame.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    hubs = entries.groupBy("bucket").agg(
        F.max_by(F.struct("doc_id", "n_shingles"), F.struct("mates", -F.col("doc_id"))).alias("hub"))
    star = (entries.join(hubs, "bucket").where("doc_id != hub.doc_id")
            .where(alike("n_shingles", "hub.n_shingles", similarity_percent))
            .select("doc_id", F.col("hub.doc_id").alias("hub_id")).distinct())
    of_hub = odd.select(F.struct("n_shingles", "odd").alias("hub"), F.col("doc_id").alias("hub_id"))
    compare(star.join(odd, "doc_id").join(of_hub, "hub_id").where(may_match("", "hub.", similarity_percent)), "first")

    # Of two documents in different groups, one is outside the bucket's largest group. So each of
    # those outside becomes a hub once, in a turn drawn by hash, and every turn has more hubs.
    now = kept(placed(entries.drop("mates")), "placed")
    largest = (now.groupBy("bucket", "component").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("bucket", "largest"))
    now = now.join(largest, "bucket").withColumn("outside", F.col("component") != F.col("largest"))
    outside = now.where("outside").groupBy("bucket").agg(F.count("*").alias("n_outside"))
    place = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("n_outside"))
    turn = F.when(F.col("outside"), F.floor(F.log(float(HUB_GROWTH), place + 1)).cast("int"))
    still = kept(now.join(outside, "bucket").select("doc_id", "n_shingles", "bucket", turn.alias("turn"))
                 .join(odd, ["doc_id", "n_shingles"]), "open")
    for turn in range((still.agg(F.max("turn")).first()[0] or 0) + 1):
        members = placed(still.where(F.coalesce(F.col("turn") >= turn, F.lit(True))))
        hubs = members.where(F.col("turn") == turn).select(
            "bucket", F.struct("doc_id", "n_shingles", "odd", "component").alias("hub"))
        compare(members.join(hubs, "bucket").where("component != hub.component")
                .where(may_match("", "hub.", similarity_percent))
                .select("doc_id", F.col("hub.doc_id").alias("hub_id")), str(turn))
    if groups is not None:
        found = groups.withColumnRenamed("doc_id", "first_id")
        equal = equal.join(found, "first_id", "left").withColumn("first_id", F.coalesce("component", "first_id")).drop("component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id"))
    return (sets.join(equal, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", component.alias("component_id")))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Rows with equal doc_id and text are one document, also without a doc_id; rows that
    share their doc_id alone are several. Documents without words all stay, but for such repeats.
    Documents are told apart by a 64-bit hash, so that none has to be copied to number it.
    """
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    ids = docs.select(key.alias("key"), "doc_id")
    groups = (near_duplicates(docs.select(key.alias("doc_id"), "text"), **options).select(F.col("doc_id").alias("key"), "component_id")
              .distinct().join(ids.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "key"))
    path = new_work_dir(docs.sparkSession, "groups")
    groups.write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first"))
    fate = groups.join(first, "component_id").select("key", (F.col("key") == F.col("first")).alias("stays"), "copies")
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    whole = keyed.join(fate.where("not stays or copies > 1").select("key"), "key", "left_anti").select("doc.*")
    repeated = keyed.join(fate.where("stays and copies > 1").select("key"), "key", "left_semi")
    return whole.union(repeated.groupBy("key").agg(F.max_by("doc", F.xxhash64("doc")).alias("doc")).select("doc.*"))
