"""Latest-row selection, type-2 history, merges, audits and keys."""

import datetime as dt

from pyspark.sql import functions as F

from caixaforte.operators.history import dedupe_latest, scd2_audit, scd2_history, scd2_merge
from caixaforte.operators.keys import assign_surrogate_keys

SCHEMA = "k string, v string, ingestion_ts timestamp_ntz, row_seq bigint, ingestion_id string"


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_dedupe_latest_orders_by_time_then_seq_then_id(spark):
    rows = [("1", "a", ts("2024-01-01 10:00:00"), 5, "i1"),
            ("1", "b", ts("2024-01-02 10:00:00"), None, "i2"),
            ("1", "c", ts("2023-12-31 10:00:00"), 9, "i3"),   # replay with older time never wins
            ("2", "x", ts("2024-01-01 10:00:00"), None, "j1"),
            ("2", "y", ts("2024-01-01 10:00:00"), 1, "j2"),   # null row_seq is lowest
            ("2", "y", ts("2024-01-01 10:00:00"), 1, "j2")]   # exact copy
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.k: r.v for r in dedupe_latest(df, ["k"]).collect()}
    assert out == {"1": "b", "2": "y"}
    again = dedupe_latest(dedupe_latest(df, ["k"]), ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dedupe_latest(df, ["k"]).collect()))


def history(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((r.k, str(r.v), str(r.vigencia_inicio), str(r.vigencia_fim), r.is_current)
                  for r in scd2_history(df, "k", ["v"]).collect())


def test_scd2_rules(spark):
    rows = [
        ("r", "A", ts("2024-01-01 09:00:00"), 1, "a"), ("r", "A", ts("2024-01-05 09:00:00"), 2, "b"),  # replay
        ("m", "A", ts("2024-01-01 09:00:00"), 1, "c"), ("m", "B", ts("2024-02-01 09:00:00"), 2, "d"),
        ("m", "A", ts("2024-03-01 09:00:00"), 3, "e"),                                                   # A→B→A
        ("n", "A", ts("2024-01-01 09:00:00"), 1, "f"), ("n", None, ts("2024-01-02 09:00:00"), 2, "g"),  # to NULL
        ("d", "A", ts("2024-01-01 09:00:00"), 1, "h"), ("d", "B", ts("2024-01-03 09:00:00"), 2, "i"),
        ("d", "C", ts("2024-01-03 18:00:00"), 3, "j"),                                                   # same day
    ]
    assert history(spark, rows) == [
        ("d", "A", "2024-01-01", "2024-01-03", False), ("d", "C", "2024-01-03", "None", True),
        ("m", "A", "2024-01-01", "2024-02-01", False), ("m", "A", "2024-03-01", "None", True),
        ("m", "B", "2024-02-01", "2024-03-01", False),
        ("n", "A", "2024-01-01", "2024-01-02", False), ("n", "None", "2024-01-02", "None", True),
        ("r", "A", "2024-01-01", "None", True)]


def test_scd2_merge_equals_full_rebuild(spark):
    rows = [("a", "1", ts("2024-01-01 00:00:00"), 1, "x1"), ("a", "2", ts("2024-03-01 00:00:00"), 2, "x2"),
            ("b", "1", ts("2024-01-01 00:00:00"), 1, "x3"), ("c", "1", ts("2024-01-10 00:00:00"), 1, "x4"),
            # late rows: a change landed in the middle of a's first interval, a new key, a replay
            ("a", "9", ts("2024-02-01 00:00:00"), 3, "x5"), ("d", "1", ts("2024-01-02 00:00:00"), 1, "x6"),
            ("c", "1", ts("2024-05-01 00:00:00"), 2, "x7")]
    df = spark.createDataFrame(rows, SCHEMA)
    log = df.filter(F.col("ingestion_id").isin("x1", "x2", "x3", "x4"))
    batch = df.filter(~F.col("ingestion_id").isin("x1", "x2", "x3", "x4"))
    stored = scd2_history(log, "k", ["v"])
    merged = scd2_merge(stored, log, batch, "k", ["v"])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, scd2_history(df, "k", ["v"]).collect()))
    kept_b = merged.filter("k = 'b'").collect()
    assert [tuple(r) for r in kept_b] == [tuple(r) for r in stored.filter("k = 'b'").collect()]


def test_scd2_audit_finds_faults(spark):
    def d(s):
        return dt.date.fromisoformat(s) if s else None
    rows = [("ok", d("2024-01-01"), d("2024-02-01"), False), ("ok", d("2024-02-01"), None, True),
            ("gap", d("2024-01-01"), d("2024-01-10"), False), ("gap", d("2024-01-20"), None, True),
            ("ovl", d("2024-01-01"), d("2024-03-01"), True), ("ovl", d("2024-02-01"), None, True),
            ("none", d("2024-01-01"), d("2024-02-01"), False),
            ("back", d("2024-01-05"), d("2024-01-05"), True)]
    dim = spark.createDataFrame(rows, "k string, vigencia_inicio date, vigencia_fim date, is_current boolean")
    got = sorted(tuple(r) for r in scd2_audit(dim, "k").collect())
    assert got == [("back", "fim_antes_inicio", 1), ("gap", "lacuna", 1), ("none", "sem_atual", 0),
                   ("ovl", "sobreposicao", 1), ("ovl", "varios_atuais", 2)]


def test_surrogate_keys_dense_and_partition_independent(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("id"))
    a = assign_surrogate_keys(df.repartition(7), ["id"], "sk", range_col="id", buckets=5)
    b = assign_surrogate_keys(df.repartition(2), ["id"], "sk", range_col="id", buckets=5)
    ra = sorted((r.id, r.sk) for r in a.collect())
    rb = sorted((r.id, r.sk) for r in b.collect())
    assert ra == rb
    assert [sk for _, sk in ra] == list(range(1, 501))
    h = assign_surrogate_keys(df, ["id"], "sk", start_after=1000)
    keys = sorted(r.sk for r in h.collect())
    assert keys == list(range(1001, 1501))
