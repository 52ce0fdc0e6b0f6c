"""The fragment join against a version that compares all pairs. All texts are made up."""

import random

import pytest

from caixaforte.llm import fragment_join


def plain_join(rows, words, threshold):
    sets = {}
    for i, text in rows:
        tokens = (text or "").encode().lower().split()
        n = min(words, len(tokens))
        sets[i] = {tuple(tokens[j:j + n]) for j in range(len(tokens) - n + 1)} if tokens else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= threshold * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets.items())


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Near copies with few and many edits, chains of versions, short texts, copies and odd texts."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", " \n", "one", "One", "a b", "a b c", "é 中 🎉", "x" * 3000, "word " * 3000]
    for size in (9, 12, 20, 60, 150, 400):
        base = [draw.choice(vocabulary) for _ in range(size)]
        out += [" ".join(edited(draw, base, draw.randrange(1 + size // 12))) for _ in range(25)] + [" ".join(base)] * 2
        for _ in range(15):  # each version differs a little from the one before
            base = edited(draw, base, max(1, size // 100)) + [draw.choice(vocabulary)]
            out.append(" ".join(base))
    draw.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("words, threshold, few, block", [(3, 90, 8, 2000), (5, 80, 0, 2000), (3, 90, 10 ** 6, 7)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, texts, words, threshold, few, block):
    monkeypatch.setattr(fragment_join, "FEW_PAIRS", few)
    monkeypatch.setattr(fragment_join, "BLOCK_DOCUMENTS", block)
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as digest").repartition(3)
    assert sorted(map(tuple, fragment_join.join_documents(docs, words, threshold).collect())) == plain_join(texts, words, threshold)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g h"), (2, "e f g h"), (None, "a b c d"), (3, "a b c d")]
    found = fragment_join.join_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (None, 2, None)]


def test_empty_table(spark):
    assert fragment_join.join_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
