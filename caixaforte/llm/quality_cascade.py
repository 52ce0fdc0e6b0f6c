"""Quality rules as a short-circuit cascade.

Each rule is timed and counted on a small sample of the documents; the
rules then run in order of documents rejected per second, and a document
that one rejects skips the rest. The order changes only the time: a
document is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caixaforte.llm.texts import pack, per_text

SYMBOLS = b"#*$%&|<>"
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}


class Text:
    """One text and what several rules need of it, each worked out once, when first asked for."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def chars(self) -> str:
        return self.data.decode()

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.chars) - sum(self.data.count(c) for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.data.count(c) for c in SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.data.split(b"\n") if x.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in three-word windows found twice or more."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        seen, twice = set(), set()
        for x in windows:
            (twice if x in seen else seen).add(x)
        covered, total = 0, 0  # covered: the words before it are counted
        for i, x in enumerate(windows):
            if x in twice:
                total += i + 3 - max(covered, i)
                covered = i + 3
        return total

    @cached_property
    def poor_share(self) -> float:
        """Share of the text's stretches of 1,000 words in which fewer than a
        tenth of the words are distinct. The last stretch ends with the text."""
        n, size = self.n_words, min(self.n_words, 1000)
        starts = [min(i, n - size) for i in range(0, n, 1000)]
        return sum(10 * len(set(self.words[i:i + size])) < size for i in starts) / max(1, len(starts))


# Reject a text if the function is true. The limits let ordinary prose of
# any European language pass by a wide margin.
RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_phrases": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "many_symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "shouting": lambda t: 2 * t.data.count(b"!") > t.n_words,
    "capitals": lambda t: 2 * len(re.findall(r"[A-ZÀ-ÖØ-Þ]", t.chars)) > t.word_chars,
    "repeated_lines": lambda t: 100 * t.n_dup_lines > 60 * (t.data.count(b"\n") + 1),
    "few_distinct_words": lambda t: t.n_words >= 50 and t.poor_share > 0.5,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words,
}


def rule_order(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, sample_rows: int = 2000,
               seed: int = 7) -> list[str]:
    """Rule names by documents rejected per second, best first, estimated on
    at most ``sample_rows`` sampled documents. Names in their given order if
    the sample is empty."""
    def measure(batches):
        texts = [t or b"" for b in batches for t in b.column("text").cast(pa.binary()).to_pylist()]
        for name, rule in rules.items():
            views = [Text(t) for t in texts]
            start = time.perf_counter()
            rejected = sum(map(rule, views))
            yield pa.RecordBatch.from_pydict({"rule": [name], "s": [time.perf_counter() - start], "n": [float(rejected)]})

    sample = docs.select(F.col("text").cast("string").alias("text")).sample(0.1, seed).limit(sample_rows)
    found = sample.mapInArrow(measure, "rule string, s double, n double").groupBy("rule").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    gain = {r["rule"]: r["n"] / max(r["s"], 1e-9) for r in found.collect()}
    return sorted(rules, key=lambda r: -gain.get(r, 0.0))


def judge(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, measures: bool = False) -> DataFrame:
    """``row`` (the document with all its columns), ``kept`` and
    ``rejected_by``, the first rule of the cascade that rejects it. With
    ``measures``, also the counts that the rules build on, for every
    document. A null text counts as empty: it has no words and is rejected."""
    order = [(name, rules[name]) for name in rule_order(docs, rules)]

    def of(data: bytes):
        text = Text(data)
        by = next((name for name, rejects in order if rejects(text)), None)
        return (by is None, by, *(getattr(text, m) for m in MEASURES if measures))

    return per_text(pack(docs), lambda: of, {"kept": "boolean", "rejected_by": "string"} | (MEASURES if measures else {}))


def base_failed() -> Column:
    """The two limits that hold for every corpus: 50 words, and at most half of them in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
