"""Documents with nearly the same word sequences, joined fragment by fragment.

All word sequences (shingles) have one global order, that of their hashes.
Cutting it into fragments cuts every document's set at the same places. The
overlap of two documents is counted in each fragment for itself, and the
counts are summed per pair. No step needs two whole documents at once.

Fragments also find the candidates. Two similar documents differ in few
shingles, so if the order is cut into more fragments than that, some fragment
is the same in both. Documents that share none with another are done. Among
the others, a pair must share one of the rarest shingles of both: each has
fewer shingles that its partner may lack than it has rare ones to look at.

Large groups of near copies would have links without number, so only links
that can join two components are looked for: first every document is compared
with the one in its bucket that has least text of its own, then what is left
outside a bucket's largest component with all the rest of the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caixaforte.llm.components import connected_components
from caixaforte.llm.near_dedup import WordHashes, shingles
from caixaforte.llm.texts import MIX, mixed
from caixaforte.session import materialize

FRAGMENT_BITS = 3  # the order is cut into eight fragments for counting
SPARE = 4  # equal fragments of similar documents at least; all of them are empty for less than 3 in a million pairs
BLOCK_DOCUMENTS = 2000  # of a bucket in one task, on average
STAR_ROUNDS = 4
FEW_PAIRS = 8  # for each entry of the buckets


class Cuts:
    """Keys of a set's fragments, of which similar sets share at least ``SPARE``.

    The number of fragments must suit both sets, so it depends on the class
    of their sizes. Similar sets lie in the same class or in neighbouring
    ones; a set has keys for its own class, and for the next if a similar
    set may lie there."""

    def __init__(self, threshold: int):
        self.threshold, self.starts = threshold, [1]

    def fragments(self, size_class: int) -> int:
        while len(self.starts) < size_class + 2:
            self.starts.append(max(self.starts[-1] + 1, -(-100 * self.starts[-1] // self.threshold), self.starts[-1] * 3 // 2))
        return 2 * (self.starts[size_class + 1] - 1) * (100 - self.threshold) // (100 + self.threshold) + SPARE

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        n = len(hashes)
        while self.starts[-1] <= n:
            self.fragments(len(self.starts))
        own = int(np.searchsorted(self.starts, n, "right")) - 1
        spread, out = mixed(hashes), []
        for c in range(own, own + 1 + (100 * n >= self.threshold * self.starts[own + 1])):
            at = ((hashes >> np.uint64(32)) * np.uint64(self.fragments(c))) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            out.append(mixed(mixed(np.add.reduceat(spread, first) + at[first] * MIX) + np.uint64(c)))
        return np.concatenate(out).view(np.int64)


def signatures(texts: DataFrame, words: int, threshold: int) -> DataFrame:
    """(doc_id, n_shingles, digest, keys): digest is equal for equal sets."""
    def run(batches):
        cuts, hashes = Cuts(threshold), WordHashes()
        for batch in batches:
            sets = [shingles(t or b"", words, hashes) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([cuts.keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def fragment_sets(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, fragment, hashes) of (doc_id, digest, text), for texts whose set has the digest."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for doc, digest, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "digest")), batch.column("text").cast(pa.binary()).to_pylist()):
                s = shingles(text or b"", words, hashes)
                if xxhash.xxh3_128_digest(s.tobytes()) != digest:
                    continue
                at = s >> np.uint64(64 - FRAGMENT_BITS)
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(first), pa.int64()), pa.array([len(s)] * len(first), pa.int64()), pa.array(at[first].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array([*first, len(s)], pa.int32()), pa.array(s.view(np.int64)))], names=["doc_id", "n", "fragment", "hashes"])

    return texts.mapInArrow(run, "doc_id long, n long, fragment int, hashes array<long>").dropDuplicates(["doc_id", "fragment"])


def rare_entries(sets: DataFrame, threshold: int) -> DataFrame:
    """(bucket, doc_id, n, own): each document's rarest shingles that others
    have too, as buckets. ``own`` counts its shingles that no other has. Any
    two similar documents share a bucket."""
    entries = sets.select("doc_id", "n", F.explode("hashes").alias("bucket"))
    entries = entries.withColumn("documents", F.count("*").over(Window.partitionBy("bucket")).cast("int")).where("documents > 1")
    shared = entries.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "bucket"))).alias("shared"))
    shared = shared.withColumn("own", F.col("n") - F.size("shared"))
    looked_at = F.floor(F.col("n") * (100 - threshold) / 100) + 1 - F.col("own")
    return shared.where(looked_at > 0).select("doc_id", "n", "own", F.explode(F.slice("shared", F.lit(1), looked_at.cast("int"))).alias("s")).select(
        F.col("s.bucket").alias("bucket"), "doc_id", "n", "own")


def may_link(threshold: int) -> Column:
    """Whether a (n, own) and b leave room for enough common shingles."""
    most = F.least(F.expr("a.n - a.own"), F.expr("b.n - b.own"))
    return (100 + threshold) * most >= threshold * F.expr("a.n + b.n")


def similar(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) that are linked, by their overlaps summed over all fragments."""
    # both joins deal the sets out alike, so Spark moves them once
    both = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(2 ** FRAGMENT_BITS - 1))))
    both = both.join(sets.alias("l"), F.expr("a = l.doc_id and part = l.fragment")).join(sets.alias("r"), F.expr("b = r.doc_id and part = r.fragment"))
    partial = both.select("a", "b", F.col("l.n").alias("n_a"), F.col("r.n").alias("n_b"), F.size(F.array_intersect("l.hashes", "r.hashes")).alias("common"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return summed.where((100 + threshold) * F.col("common") >= threshold * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def linked_components(sets: DataFrame, threshold: int) -> DataFrame:
    """(node, component) of all documents that have a link."""
    entries = materialize(rare_entries(sets, threshold))
    links, joined, components, most = None, True, sets.sparkSession.range(0).selectExpr("id as node", "id as component"), FEW_PAIRS * entries.count()
    for stars in range(STAR_ROUNDS + 1):
        placed = entries.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.min(F.struct("own", "doc_id", "n")).alias("hub"))
        buckets = parts.groupBy("bucket").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
        buckets = materialize(buckets.where("parts > 1").select("bucket", "size", F.col("largest.component").alias("largest"), (F.col("size") - F.col("largest.size")).alias("rest")))
        left = buckets.agg(F.sum(F.col("size") * F.col("rest"))).first()[0] or 0
        if left == 0:
            break
        last = left <= most or stars == STAR_ROUNDS or not joined
        opened = placed.join(buckets, "bucket")
        if last:
            blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int")
            a = opened.where("component <> largest").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
            b = opened.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            # of two documents outside the largest component, each pair is taken once
            new = F.expr("a.component <> b.component and (b.component = b.largest or a.doc_id < b.doc_id)")
            pairs = a.alias("a").join(b.alias("b"), F.expr("a.bucket = b.bucket and a.block = b.block") & new & may_link(threshold))
        else:
            hubs = parts.join(buckets, "bucket").where(F.lit(stars == 0) | (F.col("component") != F.col("largest")))
            hubs = hubs.groupBy("bucket").agg(F.min("hub").alias("hub"), F.min_by("component", "hub").alias("component")).select("bucket", "component", "hub.*")
            pairs = opened.alias("a").join(hubs.alias("b"), F.expr("a.bucket = b.bucket and a.component <> b.component") & may_link(threshold))
        pairs = pairs.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()
        found = materialize(similar(pairs, sets, threshold))
        joined = not found.isEmpty()
        if joined:
            links = found if links is None else links.union(found)
            components = materialize(connected_components(links))
        if last:
            break
    return components


def join_documents(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if their sets of ``words``-word sequences (A-Z
    lower-cased) have a Jaccard similarity of at least ``threshold``
    hundredths; component_id is the smallest doc_id reachable over links.
    Shorter texts count as one sequence; texts without a word are linked with
    nothing. Of rows that share a doc_id but not the text, one is compared
    with others; the rest are only linked with equal sets. Rows without
    doc_id are linked with nothing and have no component."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(signatures(texts, words, threshold))
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    firsts = classes.groupBy(F.col("first_id").alias("doc_id")).agg(F.min("digest").alias("digest"))
    keys = signed.join(firsts, ["doc_id", "digest"]).select("doc_id", F.explode("keys").alias("key"))
    sharing = Window.partitionBy("key")
    shared = F.min("doc_id").over(sharing) < F.max("doc_id").over(sharing)
    near = materialize(keys.withColumn("shared", shared).where("shared").select("doc_id").distinct().join(firsts, "doc_id"))
    sets = materialize(fragment_sets(texts.join(near, "doc_id"), words))
    of_class = classes.join(linked_components(sets, threshold).withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))
