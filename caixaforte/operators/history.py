"""Latest-row selection and type-2 history (SCD2).

All operators group or window by the natural key only, so the work spreads
over as many tasks as there are keys; no key holds more than its own
versions, so a partner with a tenth of all transactions is still one small
group here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caixaforte.specs import LATEST_ORDER


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), all columns kept.

    Expressed as ``max(struct(order..., rest...))`` per key: an aggregate, so
    Spark combines map-side before the shuffle. Exact copies tie on every
    field and collapse to one row. Idempotent.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    # rows are sorted by these columns in turn; the last key, an id, tells most of them apart at once
    latest = df.groupBy(*reversed(keys)).agg(F.max(payload).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)


def scd2_history(rows: DataFrame, key: str, tracked: Sequence[str], ts: str = "ingestion_ts",
                 order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """All versions of every key from a change log.

    Each landing day keeps its last row (by ``order``); a version starts on
    each kept day whose tracked values differ, NULL-safe, from the previous
    kept day. Replays add nothing and A→B→A gives three versions. The end of
    a version is the start of the next (half-open); the last is current.
    Output: key, tracked columns, vigencia_inicio, vigencia_fim, is_current.
    """
    tracked = list(tracked)
    values = F.struct(*[F.col(c) for c in tracked])
    daily = (rows.withColumn("_day", F.to_date(F.col(ts)))
             .groupBy(key, "_day")
             .agg(F.max(F.struct(*[F.col(c) for c in order], values.alias("_v"))).alias("_m"))
             .select(key, "_day", F.col("_m._v").alias("_v")))
    w = Window.partitionBy(key).orderBy("_day")
    changes = (daily.withColumn("_prev", F.lag("_v").over(w))
               .withColumn("_n", F.row_number().over(w))
               .filter((F.col("_n") == 1) | ~F.col("_prev").eqNullSafe(F.col("_v"))))
    versions = changes.withColumn("vigencia_fim", F.lead("_day").over(w))
    return versions.select(
        key, *[F.col("_v")[c].alias(c) for c in tracked],
        F.col("_day").alias("vigencia_inicio"), "vigencia_fim",
        F.col("vigencia_fim").isNull().alias("is_current"))


def scd2_merge(stored: DataFrame, log: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str],
               sk: str | None = None, ts: str = "ingestion_ts") -> DataFrame:
    """Merge a batch of changes into a stored history.

    Keys absent from the batch keep their stored versions untouched (absence
    is not a delete). Keys present are rebuilt from their whole change log
    (``log`` rows of those keys plus the batch): a late change can split an
    interval, and collapsed replays can turn into real changes once a late
    row lands between them, so patching intervals in place is not enough.
    When ``sk`` names a surrogate key column of ``stored``, versions that are
    unchanged keep their key and new ones get fresh keys above the stored
    maximum.
    """
    touched = batch.select(key).distinct()
    cols = list(log.columns)
    replayed = log.join(touched, key, "left_semi").unionByName(batch.select(*cols))
    rebuilt = scd2_history(replayed.dropDuplicates(["ingestion_id"]), key, tracked, ts=ts)
    kept = stored.join(touched, key, "left_anti")
    if sk is None:
        return kept.unionByName(rebuilt.select(*kept.columns))
    from caixaforte.operators.keys import assign_surrogate_keys

    same = [key, "vigencia_inicio", *tracked]
    old = stored.join(touched, key, "left_semi").select(*same, sk)
    matched = rebuilt.join(old, [rebuilt[c].eqNullSafe(old[c]) for c in same], "left") \
        .select(*[rebuilt[c] for c in rebuilt.columns], old[sk])
    reuse = matched.filter(F.col(sk).isNotNull())
    fresh = assign_surrogate_keys(matched.filter(F.col(sk).isNull()).drop(sk), [key, "vigencia_inicio"],
                                  sk, start_after=stored.agg(F.max(sk)))
    return kept.unionByName(reuse.select(*kept.columns)).unionByName(fresh.select(*kept.columns))


def scd2_audit(dim: DataFrame, key: str) -> DataFrame:
    """Faults of a type-2 table: overlaps, gaps, several or no current rows,
    and versions that end on or before their start. One row per key and
    problem with the number of offending versions (current rows for the
    current-row problems)."""
    w = Window.partitionBy(key).orderBy("vigencia_inicio", "vigencia_fim")
    prev_end = F.lag("vigencia_fim").over(w)
    has_prev = F.row_number().over(w) > 1
    flagged = dim.select(
        key, "vigencia_inicio", "vigencia_fim", "is_current",
        (has_prev & (prev_end.isNull() | (F.col("vigencia_inicio") < prev_end))).alias("sobreposicao"),
        (has_prev & prev_end.isNotNull() & (F.col("vigencia_inicio") > prev_end)).alias("lacuna"),
        (F.col("vigencia_fim").isNotNull() & (F.col("vigencia_fim") <= F.col("vigencia_inicio")))
        .alias("fim_antes_inicio"))
    per_key = flagged.groupBy(key).agg(
        F.count_if("sobreposicao").alias("sobreposicao"),
        F.count_if("lacuna").alias("lacuna"),
        F.count_if("fim_antes_inicio").alias("fim_antes_inicio"),
        F.count_if(F.col("is_current")).alias("_current"))
    issues = F.array(
        F.when(F.col("sobreposicao") > 0, F.struct(F.lit("sobreposicao").alias("problema"),
                                                     F.col("sobreposicao").alias("n"))),
        F.when(F.col("lacuna") > 0, F.struct(F.lit("lacuna").alias("problema"), F.col("lacuna").alias("n"))),
        F.when(F.col("_current") > 1, F.struct(F.lit("varios_atuais").alias("problema"),
                                               F.col("_current").alias("n"))),
        F.when(F.col("_current") == 0, F.struct(F.lit("sem_atual").alias("problema"), F.col("_current").alias("n"))),
        F.when(F.col("fim_antes_inicio") > 0, F.struct(F.lit("fim_antes_inicio").alias("problema"),
                                                       F.col("fim_antes_inicio").alias("n"))))
    return (per_key.select(key, F.explode(F.array_compact(issues)).alias("_i"))
            .select(key, F.col("_i.problema").alias("problema"), F.col("_i.n").cast("bigint").alias("n")))


def upsert_type1(target: DataFrame | None, changes: DataFrame, key: str, sk: str,
                 created: str = "criado_em", updated: str = "atualizado_em") -> DataFrame:
    """Overwrite attributes by key in place (no history).

    Stored keys keep their surrogate key and creation time; ``updated``
    moves to the change's value; new keys get fresh surrogate keys above the
    stored maximum (``changes`` must already carry ``sk`` for seeded keys).
    """
    from caixaforte.operators.keys import assign_surrogate_keys

    if target is None:
        missing = changes.filter(F.col(sk).isNull()).drop(sk)
        have = changes.filter(F.col(sk).isNotNull())
        fresh = assign_surrogate_keys(missing, [key], sk)
        return have.unionByName(fresh.select(*have.columns))
    t = target.alias("t")
    c = changes.alias("c")
    joined = t.join(c, F.col(f"t.{key}") == F.col(f"c.{key}"), "full_outer")
    cols = []
    for name in target.columns:
        if name == sk:
            cols.append(F.coalesce(F.col(f"t.{sk}"), F.col(f"c.{sk}")).alias(sk))
        elif name == created:
            cols.append(F.least(F.col(f"t.{created}"), F.col(f"c.{created}")).alias(created))
        elif name == updated:
            cols.append(F.greatest(F.col(f"t.{updated}"), F.col(f"c.{updated}")).alias(updated))
        else:
            cols.append(F.when(F.col(f"c.{key}").isNotNull(), F.col(f"c.{name}"))
                        .otherwise(F.col(f"t.{name}")).alias(name))
    merged = joined.select(*cols)
    missing = merged.filter(F.col(sk).isNull()).drop(sk)
    have = merged.filter(F.col(sk).isNotNull())
    fresh = assign_surrogate_keys(missing, [key], sk, start_after=target.agg(F.max(sk)))
    return have.unionByName(fresh.select(*have.columns))


def first_version_flag(dim: DataFrame, key: str) -> Column:
    """True for the earliest version of each key (open to the past in lookups)."""
    return F.col("vigencia_inicio") == F.min("vigencia_inicio").over(Window.partitionBy(key))
