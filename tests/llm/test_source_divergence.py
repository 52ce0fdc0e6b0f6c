"""Divergence of sources against a version that goes through all terms one by one."""

import re
import subprocess
import sys
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from caixaforte.llm.source_divergence import divergence


def plain_divergence(rows, min_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10 ** 9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = shares(own)
        q = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        pairs = []
        for (l, other), c in counts.items():
            if l == lang and other != source:
                r = shares(c)
                pairs.append((-sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept), other.encode()))
        terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("min_documents", [1, 3, 10 ** 6])
def test_equals_plain_count(spark, min_documents):
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uv'[i // 100]}" for i in range(200)]
    rows = [("en", f"s{i % 5}", " ".join(words[(i * j * j) % (20 + 36 * (i % 6))] for j in range(60))) for i in range(80)]
    rows += [("en", "s1", "Été ÉTÉ 中文,中文 naïve x WAKU_wbku"), (None, None, "wa"), (None, "a", None), ("", "b", "..."), ("fr", "s1", ""),
             ("fr", "s2", ""), ("en", None, "waku " * 500), ("en", "s1", "waku"), ("en", "s1", "waku")]
    table = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as n", "'x' as term").repartition(3)
    found = divergence(table, min_documents, 4)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, min_documents, 4)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_terms_are_compared_in_a_new_process():
    """A task may run in a Python worker that has only received its rows before."""
    code = """
import sys
import pyarrow as pa
from caixaforte.llm.source_divergence import joint_divergence
print(joint_divergence(pa.ipc.open_stream(sys.stdin.buffer).read_all()).column("value").to_pylist())
"""
    rows = [("en", "a", "x", 3, 3, 9), ("en", "a", None, 0, 0, 1), ("en", "b", None, 0, 0, 2)]
    table = pa.table([pa.array(c) for c in zip(*rows)], names=["lang", "source", "term", "n", "total", "p"])
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, table.schema) as stream:
        stream.write_table(table)
    done = subprocess.run([sys.executable, "-c", code], input=sent.getvalue().to_pybytes(), capture_output=True)
    assert done.stdout.strip() == b"[4, 4]", done.stderr.decode()  # floor((9 - 2)^2 / (9 + 2))
