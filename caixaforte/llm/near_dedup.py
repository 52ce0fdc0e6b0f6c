"""Near-duplicate documents by MinHash bands and odd sketches.

Documents that share a band of MinHash values are candidates. Their MinHash
samples, folded into parity bitmaps (odd sketches), tell by the population
count of an XOR how similar two documents are; pairs that pass are confirmed
on their full shingle sets. The result is exact up to the chance that no
band of a similar pair meets, which the number of bands holds below one in a
million at the threshold.

Groups of thousands of near copies are common, so links are not listed pair
by pair. All documents of a candidate group are compared with some of it,
the pivots, in blocks; afterwards only documents outside the group's largest
component can still have missing links, and they become the next pivots.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caixaforte.llm.components import connected_components
from caixaforte.llm.texts import MIX, mixed
from caixaforte.session import materialize

ROWS = 6  # MinHash values in a band
SKETCH_BITS = 1024
BLOCK_SHINGLES = 250_000  # in the documents compared by one task, on average
PIVOTS = 64  # of a candidate group in the first round, on average
REMEMBERED = 1_000_000


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's sequences of ``words`` words in
    lower case (A-Z only); of the whole text if it has fewer, none if it has no word."""
    tokens = text.lower().split()
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    if not len(h):
        return h
    n = min(words, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * MIX + h[i:len(h) - n + 1 + i]
    return np.unique(mixed(out))


class Sketcher:
    """MinHash bands and odd sketch of a set of 64-bit hashes."""

    def __init__(self, bands: int):
        draw = np.random.default_rng(2718)
        self.bands, self.k = bands, bands * ROWS
        self.factors = draw.integers(0, 2 ** 63, self.k, np.uint64) * np.uint64(2) + np.uint64(1)
        self.terms = draw.integers(0, 2 ** 63, self.k, np.uint64)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(self.k, 2 ** 64 - 1, np.uint64)
        for i in range(0, len(hashes), 2048):
            part = np.multiply.outer(self.factors, hashes[i:i + 2048])
            part += self.terms[:, None]
            np.minimum(out, part.min(axis=1), out)
        return out

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in minima.reshape(self.bands, ROWS).T:
            keys = mixed(keys * MIX + column)
        return keys.view(np.int64)

    def odd_sketch(self, minima: np.ndarray) -> np.ndarray:
        """Each sample flips one bit, so equal samples of two sets cancel in their XOR."""
        bits = mixed(minima + np.arange(self.k, dtype=np.uint64) * MIX) % np.uint64(SKETCH_BITS)
        return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.uint64)

    def most_odd(self, threshold: float) -> float:
        """The XOR population count that a pair at the threshold exceeds
        only by six standard deviations of its MinHash estimate."""
        low = max(0.0, threshold - 6 * math.sqrt(threshold * (1 - threshold) / self.k))
        return SKETCH_BITS / 2 * (1 - math.exp(-4 * self.k * (1 - low) / SKETCH_BITS)) + 3 * math.sqrt(SKETCH_BITS) / 2


def bands_for(threshold: float) -> int:
    return math.ceil(math.log(1e-6) / math.log(1 - threshold ** ROWS))


def signatures(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands): digest is equal for equal shingle sets."""
    def run(batches):
        sketcher, hashes = Sketcher(bands), WordHashes()
        for batch in batches:
            n, digests, keys = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                s = shingles(text or b"", words, hashes)
                n.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                keys.append(sketcher.band_keys(sketcher.minima(s)) if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(texts: DataFrame, words: int, bands: int) -> DataFrame:
    """Adds the packed shingle set and odd sketch to rows of (candidate_group, doc_id, text)."""
    def run(batches):
        sketcher, hashes = Sketcher(bands), WordHashes()
        for batch in batches:
            sets = [shingles(t or b"", words, hashes) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            odd = [sketcher.odd_sketch(sketcher.minima(s)).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("candidate_group"), batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(odd, pa.binary())],
                names=["candidate_group", "doc_id", "n", "hashes", "odd"])

    return texts.mapInArrow(run, "candidate_group long, doc_id long, n long, hashes binary, odd binary")


def links_to_pivots(ids: np.ndarray, sets: list[np.ndarray], odd: np.ndarray, pivots: np.ndarray, threshold: int,
                    most_odd: float) -> tuple[np.ndarray, np.ndarray]:
    """(documents, pivots) that connect one block's documents as their links
    with its pivots do, each document to the smallest pivot of its part. Pairs
    already joined through others are not compared. ``threshold`` is in hundredths."""
    sizes = np.array([len(s) for s in sets])
    part = np.arange(len(ids))  # the connected part of each document so far
    for p in pivots:
        there = np.flatnonzero((part != part[p]) & (100 * np.minimum(sizes, sizes[p]) >= threshold * np.maximum(sizes, sizes[p])))
        there = there[np.bitwise_count(odd[there] ^ odd[p]).sum(axis=1, dtype=np.int64) <= most_odd]
        if not len(there):
            continue
        joined = np.concatenate([sets[i] for i in there])
        at = np.minimum(np.searchsorted(sets[p], joined), sizes[p] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[there])[:-1]])
        common = np.add.reduceat((sets[p][at] == joined).astype(np.int64), starts)
        similar = there[100 * common >= threshold * (sizes[there] + sizes[p] - common)]
        part[np.isin(part, part[similar])] = part[p]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, part[pivots], ids[pivots])
    linked = np.flatnonzero((np.bincount(part, minlength=len(ids))[part] > 1) & (smallest[part] != ids))
    return ids[linked], smallest[part[linked]]


def compare(members: DataFrame, threshold: int, most_odd: float) -> DataFrame:
    """Edges (a, b) between the pivots of each candidate group and all its
    documents. A group's documents are dealt over its blocks by id and its
    pivots copied to each of them; small groups share a task."""
    tasks = max(1, math.ceil((members.agg(F.sum("n")).first()[0] or 0) / BLOCK_SHINGLES))
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = members.withColumn("block", F.explode(
        F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(home))))
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("candidate_group", "block"), F.lit(tasks)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("candidate_group", "ascending"), ("block", "ascending")])
        ids, pivot = table["doc_id"].to_numpy(), table["pivot"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["hashes"].to_pylist()]
        odd = np.frombuffer(b"".join(table["odd"].to_pylist()), np.uint64).reshape(len(ids), -1)
        group, block = table["candidate_group"].to_numpy(), table["block"].to_numpy()
        cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(block) != 0)) + 1
        found = [links_to_pivots(ids[i:j], sets[i:j], odd[i:j], np.flatnonzero(pivot[i:j]), threshold, most_odd)
                 for i, j in zip([0, *cuts], [*cuts, len(ids)])]
        return pa.table({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    return dealt.select("task", "candidate_group", "block", "doc_id", "pivot", "hashes", "odd").groupBy("task").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if their sets of ``words``-word sequences have a
    Jaccard similarity of at least ``threshold`` hundredths; component_id is
    the smallest doc_id reachable over links, and that document is kept.
    Texts without a word are linked with nothing. Rows that share a doc_id
    stand for one document. A row without doc_id can't be linked: its
    component is null and it is kept."""
    bands = bands_for(threshold / 100)
    signed = materialize(signatures(docs, words, bands))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = filled.join(classes.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"])
    keys = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    candidates = keys.join(shared, "band").select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(materialize(candidates.distinct()))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("candidate_group")), "doc_id")
    members = materialize(shingle_sets(texts.select("candidate_group", "doc_id", "text"), words, bands).where("n > 0"))
    components = linked_components(members, threshold, Sketcher(bands).most_odd(threshold / 100))
    of_class = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("class_component"))
    out = signed.join(of_class, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("doc_id")))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def linked_components(members: DataFrame, threshold: int, most_odd: float) -> DataFrame:
    """Components over confirmed links within the candidate groups. In small
    groups every document is a pivot at once. In large ones, rounds of pivots
    follow until every document outside the group's largest component has been one."""
    groups = materialize(members.groupBy("candidate_group").agg(
        F.count("*").alias("left"), F.min("doc_id").alias("first_id"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    large = groups.where(F.col("left") > PIVOTS).select("candidate_group", "blocks")
    # the smallest document is a pivot too: most edges then lead to their component's smallest at once
    pivot = drawn(PIVOTS) | (F.col("doc_id") == F.col("first_id"))
    tried = members.join(groups, "candidate_group").withColumn("pivot", pivot)
    edges = materialize(compare(tried, threshold, most_odd))
    components, most = connected_components(edges), PIVOTS
    if large.isEmpty():
        return components
    members = members.join(large, "candidate_group")
    tried = tried.where(F.col("pivot") & (F.col("left") > PIVOTS)).select("doc_id")
    while True:
        placed = members.select("candidate_group", "doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
        largest = placed.groupBy("candidate_group", "component").count().groupBy("candidate_group").agg(
            F.max_by("component", F.struct("count", "component")).alias("component"))
        rest = materialize(placed.join(largest, ["candidate_group", "component"], "left_anti").join(tried, "doc_id", "left_anti"))
        most *= 4
        left = rest.groupBy("candidate_group").agg(F.count("*").alias("left"))
        chosen = materialize(rest.join(left, "candidate_group").where(drawn(most)).select("candidate_group", "doc_id", F.lit(True).alias("pivot")))
        if chosen.isEmpty():
            return components
        now = members.join(chosen.select("candidate_group").distinct(), "candidate_group", "left_semi").join(
            chosen.drop("candidate_group"), "doc_id", "left").withColumn("pivot", F.coalesce("pivot", F.lit(False)))
        found = materialize(compare(now, threshold, most_odd))
        tried = tried.union(chosen.select("doc_id"))
        if not found.isEmpty():
            edges = edges.union(found)
            components = connected_components(edges)


def drawn(most: int) -> Column:
    """Draws about ``most`` of the ``left`` documents of a group, all if it has no more."""
    return F.pmod(F.xxhash64(F.lit(most), "doc_id"), F.col("left")) < most
