"""Corpus operators against brute-force versions, round trips and held-out
accuracy. All texts here are made up for the tests."""

import math
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from caixaforte.llm import (byte_bpe, line_spread, multiset_hash, near_dedup, passage_dedup, quality_cascade, queries, source_mix,
                            surrogates, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "ti", "su") for b in ("ran", "mel", "dor", "vis") for c in ("", "a", "en", "os")]


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def documents(spark, texts, **columns):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t ", "one", "a b", "\x00 é 🎉", "x" * 5000, "word " * 3000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, ties, a null id and source, a repeated row, and columns named as the operators' own."""
    docs = documents(spark, ODD + [prose(1), prose(2)])
    extra = spark.createDataFrame([(None, "no id", None, None, None), (8, "same text here", "en", "s2", 14)], SCHEMA)
    return docs.union(extra).withColumn("row", F.lit(1)).withColumn("size", F.lit(2)).withColumn("kept", F.lit("x"))


@pytest.mark.parametrize("pivots, block", [(near_dedup.PIVOTS, near_dedup.BLOCK_SHINGLES), (3, 400)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, pivots, block):
    monkeypatch.setattr(near_dedup, "PIVOTS", pivots)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    draw = random.Random(3)
    texts = []
    for base in range(6):
        words = prose(base, 60).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.lower().split() for t in texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = near_dedup.near_duplicates(documents(spark, texts), words=3, threshold=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_passages_stay_where_they_rank_first(spark):
    passage = prose(50, 60)
    texts = [prose(1), f"{prose(2)}\n{passage}", f"Begins here {passage} and ends.", prose(3)]
    found = passage_dedup.repeated_passages(documents(spark, texts))
    removed = {r["row"]["doc_id"]: r["removed"] for r in found.collect()}
    assert [len(removed[i]) for i in range(4)] == [0, 0, 1, 0] and removed[2][0]["first_doc_id"] == 1
    left = {r["doc_id"]: r["text"] for r in passage_dedup.without_passages(found).collect()}
    span = removed[2][0]
    assert left[2] == texts[2][:span["start"]] + texts[2][span["end"]:] and left[1] == texts[1]


def test_passages_are_removed_to_the_word(spark):
    passage = prose(50, 60).replace(".", "")  # no sentence in common
    chinese = "".join(chr(0x4e00 + random.Random(1).randrange(5000) + i) for i in range(60))
    texts = [f"{prose(1)} {passage} {prose(2)}", f"He said {passage} and left", f"甲乙{chinese}丙", f"丁{chinese}戊", prose(3, 30) + " so " + prose(3, 30)]
    found = {r["row"]["doc_id"]: r["removed"] for r in passage_dedup.repeated_passages(documents(spark, texts)).collect()}
    cut = {i: [texts[i][r["start"]:r["end"]] for r in found[i]] for i in found}
    assert cut == {0: [], 1: [passage], 2: [], 3: [chinese], 4: [prose(3, 30)]}
    assert (found[1][0]["words"], found[1][0]["first_doc_id"], found[3][0]["first_doc_id"]) == (60, 0, 2)


def test_fingerprints_add_up(spark):
    a, b = prose(1), prose(2)
    f = multiset_hash.fingerprint
    row = spark.createDataFrame([(a, b, f"{a}\n{b}", f"{b}\n{a}", prose(3))], "a string, b string, ab string, ba string, c string").select(
        (f(F.col("ab")) == f(F.col("ba"))).alias("order"), (multiset_hash.combine(f(F.col("a")), f(F.col("b"))) == f(F.col("ab"))).alias("insert"),
        (multiset_hash.combine(f(F.col("ab")), f(F.col("b")), -1) == f(F.col("a"))).alias("delete"),
        multiset_hash.likeness(f(F.col("ab")), f(F.col("a"))).alias("near"), multiset_hash.likeness(f(F.col("c")), f(F.col("a"))).alias("far")).first()
    assert row["order"] and row["insert"] and row["delete"] and row["near"] > row["far"]


def test_an_inserted_word_hardly_changes_a_fingerprint(spark):
    text = prose(1, 300)
    f = multiset_hash.fingerprint
    row = spark.createDataFrame([(text, f"Now {text}")], "a string, b string").select(
        multiset_hash.likeness(f(F.col("a")), f(F.col("b"))).alias("near"), F.element_at(f(F.col("a")), multiset_hash.EXACT + 1).alias("pieces")).first()
    assert row["near"] > 0.9 and row["pieces"] == 300


def test_edited_texts_move_each_text_once(spark):
    texts = [prose(i, 5 + i) for i in range(9)] + [None, "\u00e9\U0001f389x", ""]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for it
    try:
        edited = queries.edited_texts(documents(spark, texts))
        got = {r["doc_id"]: (r["next_id"], r["edited"]) for r in edited.collect()}
        plan = edited._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    texts = [t or "" for t in texts]
    after = texts[1:] + texts[:1]
    assert got == {i: ((i + 1) % len(texts), t[:len(t) - len(t) // 2] + n[:len(t) // 2]) for i, (t, n) in enumerate(zip(texts, after))}
    assert "ReusedExchange" in plan


def test_mix_meets_capped_targets(spark):
    sizes = {"a": 10, "b": 10, None: 20}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(100 * (n == 20), 100 * (n == 20) + 10 * n)], "doc_id long, source string")
    rows = source_mix.mix(docs, F.lit(10)).groupBy("row.source").agg(F.max("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken")).collect()
    # 6000 words by 5 : 2 : 1; a stops at 2000, b at 2000, the rest goes to the third
    assert {r["source"]: (round(r["target"]), r["taken"]) for r in rows} == {"a": (2000, 2000), "b": (2000, 2000), None: (2000, 2000)}


def test_repeated_words_are_counted_once():
    text = quality_cascade.Text(b"a b c d a b c x\nline\nline")
    assert (text.n_words, text.n_repeat_words, text.n_dup_lines, text.word_chars) == (10, 6, 1, 16)


def test_distinct_words_are_judged_over_the_whole_text():
    draw = random.Random(5)
    rich = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    poor = lambda n: [f"p{draw.randrange(60)}" for _ in range(n)]
    few = lambda words: quality_cascade.RULES["few_distinct_words"](quality_cascade.Text(" ".join(words).encode()))
    assert not few(poor(1000) + rich(4000)) and few(rich(1000) + poor(4000)) and few(poor(900)) and not few(rich(900))


def test_boilerplate_goes_and_copies_stay(spark):
    line = "Read our terms of use"
    docs = spark.createDataFrame([(i, f"{prose(i)}\n{line}\n{prose(i + 100)}", f"s{i}") for i in range(12)] + [(20, line, "s1")], "doc_id long, text string, source string")
    got = {r["row"]["doc_id"]: (r["text"], r["n_removed"]) for r in line_spread.drop_boilerplate(docs, min_sites=10).collect()}
    assert got[3] == (f"{prose(3)}\n{prose(103)}", 1) and got[20] == (line, 0)


def test_tokens_equal_the_library():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    bpe = byte_bpe.ByteBpe(tokens)
    for text in [t or "" for t in ODD] + [prose(1, 2000), "<|endoftext|>", "ababab" * 300, "日本語のテキスト"]:
        assert bpe.encode(text) == library.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_surrogates_are_consistent_and_distinct(spark):
    # invented people and numbers
    texts = ["Mr. John Smith, ann.7@corp.example.com", "ANN.7@CORP.EXAMPLE.COM or +1 (222) 555-0101", "+1 222 555 0101", *[f"card 4111 1111 1111 {i:04d}" for i in range(50)]]
    got = [r["text"] for r in surrogates.replace_entities(documents(spark, texts)).orderBy("row.doc_id").collect()]
    assert got[0].startswith("Mr. ") and "Smith" not in got[0] and got[1].split(" or ")[0] == got[0].split(", ")[1].upper()
    assert "".join(filter(str.isdigit, got[1].split(" or ")[1])) == "".join(filter(str.isdigit, got[2]))
    assert len(set(got[3:])) == 50 and not set(got) & set(texts)


def test_toxic_texts_are_told_apart(spark):
    insult = lambda i: prose(i).replace(".", " you grubnark.", 2)  # an invented insult
    docs = documents(spark, [insult(i) if i % 4 == 0 else prose(i) for i in range(200)])
    model = toxicity.fit(docs.where("doc_id < 150"), (F.col("doc_id") % 4 == 0).cast("int"))
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(150, 200))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts = [prose(i, 120) for i in range(40)]
    texts += [texts[5], "#### $$$ &&& " * 60, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in got.collect()}
    assert ids <= set(range(40)) and len(ids) >= 20 and got.where("n_tokens = 0").isEmpty()
