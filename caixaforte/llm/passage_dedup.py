"""Removal of passages that repeat across documents.

Every run of ``min_words`` words is hashed, wherever it begins. Hashes are
compared over all documents; the occurrence that ranks first (by doc_id,
then position) stays, and the words of the later ones are removed. A
repeated passage is thus found to the word, also in the middle of sentences.
Spans refer to the original text, so removal can be reviewed or undone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.llm.near_dedup import WordHashes
from caixaforte.llm.texts import MIX, mixed, pack

# Scripts without spaces between words: a Chinese or Japanese character counts
# as a word, and so does a Thai, Lao, Burmese or Khmer consonant with what follows it.
SIGN = "、-ヿ㐀-鿿豈-﫿！-／：-？\U00020000-\U0003ffff"
CONSONANT, MARK = "ก-ฮກ-ຮက-အក-អ", "ฯ-๎ຯ-໎ဢ-ှឣ-៓"
TOKEN = re.compile(rf"[{SIGN}]|[{CONSONANT}][{MARK}]*|[^\s{SIGN}{CONSONANT}]+")
SPACELESS = re.compile(f"[{SIGN}{CONSONANT}]")
NO_ID = 2 ** 62  # documents without an id rank from here on, by the hash of their text
PHRASE = 5  # words
PACKED = {"doc_id": np.int64, "version": np.int32, "at": np.uint32, "n": np.uint8, "phrase": np.uint32, "hashes": np.uint32}
BUCKET_CHARS = 10_000_000  # of the texts whose hashes are compared at once, on average
BUCKETS = 512  # at least
FLUSH = 2_000_000  # hashes that a task gathers before it deals them out


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each value on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def phrases(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out *= MIX
        out += words[i:len(out) + i]
    return mixed(out)


def run_hashes(text: str, min_words: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """For the ``min_words`` words from each word on, the lowest hash of a
    phrase in them, which neighbours mostly share, and a hash of them all.
    Case and white space don't count."""
    text = text.lower()
    words = text.split() if text.isascii() or not SPACELESS.search(text) else TOKEN.findall(text)
    if len(words) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    h, phrase = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), min(PHRASE, min_words)
    return mixed(lowest(phrases(h, phrase), min_words - phrase + 1) * MIX), phrases(h, min_words).astype(np.uint32)


def dealt_hashes(docs: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """Packed hashes by bucket. Neighbours with the same lowest phrase are
    in one stretch: (doc_id, version, at, n, phrase), and n ``hashes``."""
    def run(batches):
        words, found, size = WordHashes(), [], 0

        def dealt():
            doc_id, version, at, n, phrase = (np.concatenate(c) for c in list(zip(*found))[:5])
            hashes = np.concatenate([f[5] for f in found])
            bucket = (phrase >> np.uint64(33)).astype(np.int64) % buckets
            order, of_hash = np.argsort(bucket, kind="stable"), np.argsort(np.repeat(bucket, n), kind="stable")
            there, starts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
            ends = np.cumsum(n[order], dtype=np.int64)[starts + sizes - 1]
            columns = [np.split(c[order], starts[1:]) for c in (doc_id, version, at, n, phrase.astype(np.uint32))] + [np.split(hashes[of_hash], ends[:-1])]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(there), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns)], names=["bucket", *PACKED])

        for batch in batches:
            for doc_id, version, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text"))):
                phrase, hashes = run_hashes(text or "", min_words, words)
                if len(hashes):
                    new = np.arange(len(hashes)) % 255 == 0  # so that n fits a byte
                    new[1:] |= phrase[1:] != phrase[:-1]
                    at = np.flatnonzero(new)
                    found.append((np.full(len(at), doc_id, np.int64), np.full(len(at), version, np.int32), at.astype(np.uint32),
                                  np.diff(at, append=len(hashes)).astype(np.uint8), phrase[at], hashes))
                    size += len(hashes)
                if size > FLUSH:
                    yield dealt()
                    size = 0
        if size:
            yield dealt()

    return docs.select("doc_id", "version", "text").mapInArrow(run, f"bucket long, {', '.join(c + ' binary' for c in PACKED)}")


def later_occurrences(dealt: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, at, n, first_id): the runs of words that begin at
    the n words from ``at`` on occur before, first in ``first_id``."""
    def run(table: pa.Table) -> pa.Table:
        doc_id, version, at, n, phrase, hashes = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in PACKED.items())
        of = np.repeat(np.arange(len(n)), n)
        at = at[of].astype(np.int64) + np.arange(len(of)) - (np.cumsum(n, dtype=np.int64) - n)[of]
        hashes = phrase[of].astype(np.uint64) << np.uint64(32) | hashes
        order = np.argsort(hashes)
        twice = np.zeros(len(order) + 1, bool)
        twice[1:-1] = np.diff(hashes[order]) == 0
        order = order[twice[1:] | twice[:-1]]
        order = order[np.lexsort((at[order], doc_id[of[order]], hashes[order]))]
        ids, at, version, hashes = doc_id[of[order]], at[order], version[of[order]], hashes[order]
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        # what a document has first itself, it repeats only after that occurrence's end
        later = np.flatnonzero((ids != ids[first]) | (at >= at[first] + min_words))
        ids, at, version, first = ids[later], at[later], version[later], ids[first][later]
        order = np.lexsort((at, first, version, ids))
        ids, at, version, first = ids[order], at[order], version[order], first[order]
        starts = np.flatnonzero((np.diff(ids, prepend=-1) != 0) | (np.diff(version, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0) | (np.diff(at, prepend=-1) > 1)
                                | (np.arange(len(ids)) == 0))
        ends = np.append(starts[1:], len(ids)) - 1 if len(ids) else starts
        return pa.table({"doc_id": ids[starts], "version": version[starts], "at": at[starts], "n": at[ends] - at[starts] + 1, "first_id": first[starts]})

    return dealt.groupBy("bucket").applyInArrow(run, "doc_id long, version int, at long, n long, first_id long")


def repeated_runs(text: str, again: list[dict], min_words: int) -> list[tuple[int, int, int, int]]:
    """(start, end, words, document of the first occurrence) of the passages
    to remove; ``again`` has the later occurrences in ascending order."""
    passages = []
    for r in again:
        end = r["at"] + r["n"] - 1 + min_words
        if passages and r["at"] <= passages[-1][1]:
            passages[-1][1] = max(end, passages[-1][1])
        else:
            passages.append([r["at"], end, r["first_id"]])
    spans = [m.span() for m in TOKEN.finditer(text)]
    return [(spans[a][0], spans[b - 1][1], b - a, first) for a, b, first in passages]


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``row`` (the document with all its columns) and ``removed``, an array
    of (start, end, words, first_doc_id) in ascending order, empty if nothing
    of the text repeats an earlier passage of ``min_words`` words or more.
    Adjoining passages are one; it names the document that has its beginning first.

    Passages are compared across and within documents. Rows that share a
    doc_id rank as one document; rows without one rank last, equal texts together, and
    are named by null. Null
    and empty texts have no passages."""
    rank = lambda doc_id, text: F.coalesce(doc_id.cast("long"), F.xxhash64(text).bitwiseAND(NO_ID - 1) + NO_ID)
    version = F.hash("text")  # tells the texts of rows that share a doc_id apart
    texts = docs.select(rank(F.col("doc_id"), F.col("text")).alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("version", version)
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    again = later_occurrences(dealt_hashes(texts, min_words, max(BUCKETS, chars // BUCKET_CHARS)), min_words)
    again = again.groupBy(F.col("doc_id").alias("id"), "version").agg(F.sort_array(F.collect_list(F.struct("at", "n", "first_id"))).alias("again"))
    rows = pack(docs).withColumn("id", rank(F.col("row.doc_id"), F.col("text"))).withColumn("version", version)
    rows = rows.join(again, ["id", "version"], "left").select("row", "text", "again")
    kind = "array<struct<start:long,end:long,words:long,first_doc_id:long>>"
    fields = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "end", "words", "first_doc_id")]))

    def run(batches):
        for batch in batches:
            out = []
            for text, again in zip(batch.column("text").to_pylist(), batch.column("again").to_pylist()):
                runs = repeated_runs(text, again, min_words) if again else []
                out.append([{"start": s, "end": e, "words": n, "first_doc_id": first if first < NO_ID else None} for s, e, n, first in runs])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, fields)], names=["row", "removed"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, removed {kind}"
    return rows.mapInArrow(run, schema)


def without_passages(found: DataFrame) -> DataFrame:
    """The documents that ``repeated_passages`` returned, their texts without the removed spans."""
    text, removed = F.col("row.text"), F.col("removed")
    begins = F.concat(F.array(F.lit(0).cast("long")), removed["end"])
    ends = F.concat(removed["start"], F.array(F.length(text).cast("long")))
    rest = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))), "")
    names = [f.name for f in found.schema["row"].dataType.fields]
    return found.select(*[F.when(F.size(removed) > 0, rest).otherwise(text).alias(n) if n == "text" else F.col(f"row.`{n}`") for n in names])
