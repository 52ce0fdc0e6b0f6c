"""How far the sources of each language differ in what they write about.

Each source's term counts, smoothed to shares, are compared with those of
every other source of its language, and its most telling terms are listed.
The divergence of a term's shares p and q, in billionths, is
floor((p - q)^2 / (p + q)); all arithmetic is exact.

Sources share most of their term counts: nearly all terms occur never, once
or twice. So terms are held as bitsets by (source, count). The AND of two
sources' bitsets tells by its population count how many terms have that pair
of counts, and the divergence is worked out once for all of them. The terms
that a source lacks are the complement of its other bitsets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caixaforte.session import materialize

BILLION = 1_000_000_000
BUCKET_TERMS = 4096  # terms compared by one task, on average
# ASCII letters in lower case, white space for all other ASCII characters
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class TermNumbers(dict):
    """Numbers of terms, in order of appearance."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per language and term of a batch of texts: the sources that
    have it, with occurrences and documents. Each text also has the empty term once."""
    numbers, sources, langs = TermNumbers(), TermNumbers(), TermNumbers()
    texts = [np.fromiter(map(numbers.__getitem__, [b"", *t.translate(LETTERS).split()]), np.int64)
             for t in batch.column("text").cast(pa.binary()).to_pylist()]
    sizes, term = [len(t) for t in texts], np.concatenate(texts)
    source = np.fromiter((sources[s] for s in batch.column("source").to_pylist()), np.int64, len(texts))
    lang = np.fromiter((langs[s] for s in batch.column("lang").to_pylist()), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), sizes)
    found = np.sort(((lang[text] * len(numbers) + term) * len(sources) + source[text]) * len(texts) + text)
    group = found // len(texts)
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    n = np.diff(np.append(first, len(group)))
    documents = np.add.reduceat(np.concatenate([[True], found[1:] != found[:-1]]).astype(np.int64), first)
    group = group[first]
    key, source = np.divmod(group, len(sources))
    key, start = np.unique(key, return_index=True)
    lang, term = np.divmod(key, len(numbers))
    offsets = pa.array([*start, len(group)], pa.int32())
    values = {"sources": pa.array(sources, pa.string()).take(pa.array(source)), "n": pa.array(n), "documents": pa.array(documents)}
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()).take(pa.array(lang)), pa.array(numbers, pa.binary()).take(pa.array(term)).cast(pa.string()),
         *(pa.ListArray.from_arrays(offsets, v) for v in values.values())], names=["lang", "term", *values])


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, source, total, n) of the terms that enough documents of
    their language have: occurrences in the language and in the source. A
    term is a run of ASCII letters, lower-cased, and characters beyond ASCII.
    Each source also has an empty term."""
    def run(batches):
        yield from (count_batch(batch) for batch in batches if batch.num_rows)

    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = text.mapInArrow(run, "lang string, term string, sources array<string>, n array<long>, documents array<long>")
    term = Window.partitionBy("term", "lang")  # sorts by the term first, which tells most rows apart; all that follows is dealt out by it
    counted = counted.withColumn("total", F.sum(added("n")).over(term)).withColumn("in_documents", F.sum(added("documents")).over(term))
    kept = counted.where((F.col("term") == "") | (F.col("in_documents") >= min_documents))
    each = kept.select("lang", "term", "total", F.inline(F.arrays_zip(F.col("sources").alias("source"), "n")))
    return each.groupBy("lang", "term", "source", "total").agg(F.sum("n").alias("n"))


def added(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, one at least. ``n`` may be so
    large that a billion times it needs more than 64 bits."""
    whole = F.lit(BILLION).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", whole, (total + 2 * terms).cast("decimal(19,0)")) + 1


def joint_divergence(table: pa.Table) -> pa.Table:
    """(lang, source, item, value) for all ordered pairs of sources over one
    bucket of a language's terms. Rows without a term give each source's share of a term that it lacks."""
    named = table.filter(pc.is_valid(table["term"]))
    lacking = table.filter(pc.is_null(table["term"])).sort_by("source")
    sources = lacking["source"].to_pylist()
    at = {s: i for i, s in enumerate(sources)}
    value = np.zeros((len(sources), len(sources)), np.int64)
    # terms in order of their frequency, so that the 64 terms of a bitset's word have few different counts
    totals = named.select(["term", "total"]).group_by("term").aggregate([("total", "max")]).sort_by([("total_max", "descending"), ("term", "ascending")])
    order = {t: i for i, t in enumerate(totals["term"].to_pylist())}
    term = np.fromiter((order[t] for t in named["term"].to_pylist()), np.int64, len(named))
    source = np.fromiter((at[s] for s in named["source"].to_pylist()), np.int64, len(named))
    n, p = named["n"].to_numpy(), named["p"].to_numpy()
    by_word = np.lexsort((n, source, term // 64))
    term, source, n, p = term[by_word], source[by_word], n[by_word], p[by_word]
    cuts = np.searchsorted(term // 64, np.arange(math.ceil(len(order) / 64) + 1))
    for word, (i, j) in enumerate(zip(cuts, cuts[1:])):
        valid = np.uint64(2 ** min(64, len(order) - 64 * word) - 1)
        add_word(value, valid, term[i:j] % 64, source[i:j], n[i:j], p[i:j], lacking["p"].to_numpy())
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = np.array(sources, object)
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "source": pa.array(names[a], pa.string()),
                     "item": pa.array(names[b], pa.string()), "value": pa.array((value + value.T)[a, b], pa.int64())})


def add_word(value: np.ndarray, valid: np.uint64, bit: np.ndarray, source: np.ndarray, n: np.ndarray, p: np.ndarray, p_lacking: np.ndarray) -> None:
    """Adds the divergences of up to 64 terms to the upper half of ``value``
    (source by source). Rows are sorted by source and count."""
    size = len(value)
    first = np.flatnonzero(np.concatenate([[True], (source[1:] != source[:-1]) | (n[1:] != n[:-1])]))
    sets = np.bitwise_or.reduceat(np.uint64(1) << bit.astype(np.uint64), first)
    held = np.zeros(size, np.uint64)
    np.bitwise_or.at(held, source[first], sets)
    owner = np.concatenate([source[first], np.arange(size)])
    sets, p = np.concatenate([sets, valid & ~held]), np.concatenate([p[first], p_lacking])
    order = np.argsort(owner, kind="stable")
    owner, sets, p = owner[order], sets[order], p[order]
    ends = np.searchsorted(owner, np.arange(size), "right")
    start = 0
    for a, end in enumerate(ends):
        terms = np.bitwise_count(sets[start:end, None] & sets[None, end:])
        own, other = np.nonzero(terms)
        p1, p2 = p[start + own], p[end + other]
        np.add.at(value[a], owner[end + other], terms[own, other] * ((p1 - p2) ** 2 // (p1 + p2)))
        start = end


def divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) of documents with lang, source and text.

    Part ``pair`` has every other source of the language, by divergence
    summed over all terms that ``min_documents`` of the language's documents
    have. Part ``term`` has the ``top_terms`` terms that set the source most
    apart from its language's whole text, of those that it uses more. Nulls
    count as empty strings; a source without terms is compared like any other."""
    counts = materialize(term_counts(docs, min_documents))
    kept = counts.where("term <> ''")
    langs = counts.select("lang").distinct().join(kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_n")), "lang", "left")
    langs = langs.na.fill(0).withColumn("buckets", F.greatest(F.ceil(F.col("terms") / BUCKET_TERMS), F.lit(1)).cast("int"))
    groups = counts.where("term = ''").select("lang", "source").join(kept.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
    groups = materialize(groups.na.fill(0).join(langs, "lang"))
    shared = materialize(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "total", share(F.col("n"), F.col("source_n"), F.col("terms")).alias("p"),
        share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("q"), F.pmod(F.xxhash64("term"), F.col("buckets")).cast("int").alias("bucket")))

    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("total"),
                            F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_n"), F.col("terms"))).otherwise(1).alias("p"),
                            F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    parts = shared.drop("q").unionByName(lacking).groupBy("lang", "bucket").applyInArrow(joint_divergence, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    telling = shared.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(telling.withColumn("part", F.lit("term")).select(columns))
