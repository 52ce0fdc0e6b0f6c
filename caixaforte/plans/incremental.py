"""Incremental maintenance: late changes, restated balances, refreshed
summaries, orphan retries and month-by-month replays.

Each operation rewrites only what a batch touches and proves, in its job,
that the result equals a full rebuild over all rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.operators.history import scd2_history, scd2_merge
from caixaforte.session import materialize
from caixaforte.sources.layers import read_text, remove_own_partition, write_layer, write_text


def touched_accrual_months(old_tx: DataFrame, new_tx: DataFrame, new_raw_keys: DataFrame,
                           keys: Sequence[str] = ("source_system", "id_transacao_natural")) -> DataFrame:
    """Accrual months (yyyy-MM) whose transactions change when the keys in
    ``new_raw_keys`` land: the month of the replaced version and the month
    of the new one."""
    keys = list(keys)
    month = F.date_format("data_competencia", "yyyy-MM").alias("ano_mes")
    k = new_raw_keys.select(*keys).distinct()
    old = old_tx.join(k, keys, "left_semi").select(month)
    new = new_tx.join(k, keys, "left_semi").select(month)
    return old.unionByName(new).distinct()


def refresh_partitions(spark: SparkSession, stored_path: str, fresh: DataFrame, touched: DataFrame,
                       column: str, run_token: str) -> None:
    """Rewrite only the ``touched`` partitions of a stored table with the
    ``fresh`` rows of those partitions; a touched partition left without
    rows is removed, which is allowed only for a table this run created
    (see ``claim_table``)."""
    rows = fresh.join(touched, column, "left_semi")
    write_layer(rows, stored_path, partition_by=[column], mode="overwrite")
    present = {r[0] for r in rows.select(column).distinct().collect()}
    for r in touched.collect():
        if r[0] not in present:
            remove_own_partition(spark, stored_path, column, r[0], run_token)


def merge_history_batches(spark: SparkSession, rows: DataFrame, key: str, tracked: Sequence[str], state: str,
                          batch_col: str = "_lote", resume: bool = True) -> DataFrame:
    """Apply batches of a change log one after another into a stored
    history, each step merging its batch as late changes would be merged.

    The log is appended per batch (one partition per batch, rewritten
    whole if the batch is applied again) and each step writes the history
    it leaves; ``state/_ultimo`` records the last applied batch, so a
    restart resumes after it and applying a batch twice changes nothing.
    Rows that have joined an applied batch since are merged at the restart.
    Returns the history after the last batch.
    """
    batches = sorted(r[0] for r in rows.select(batch_col).distinct().collect())
    last = read_text(spark, f"{state}/_ultimo") if resume else None
    cols = [c for c in rows.columns if c != batch_col]
    log_schema = rows.schema
    hist_path = None
    if last is not None:
        last, hist_path = last.split("\n")
        log = spark.read.schema(log_schema).parquet(f"{state}/log").select(*rows.columns)
        late = materialize(rows.filter(F.col(batch_col) <= last).exceptAll(log))
        if not late.isEmpty():
            hist = scd2_merge(spark.read.parquet(hist_path), log.select(*cols), late.select(*cols), key, tracked)
            hist_path = f"{state}/historico/atrasados-{uuid.uuid4().hex}"
            hist.write.parquet(hist_path)
            write_text(spark, f"{state}/_ultimo", f"{last}\n{hist_path}")
            late.write.mode("append").partitionBy(batch_col).parquet(f"{state}/log")
    for b in batches:
        if last is not None and b <= last:
            continue
        batch = rows.filter(F.col(batch_col) == b)
        if hist_path is None:
            hist = scd2_history(batch.select(*cols), key, tracked)
        else:
            prev_hist = spark.read.parquet(hist_path)
            prev_log = spark.read.schema(log_schema).parquet(f"{state}/log") \
                .filter(F.col(batch_col) < b).select(*cols)
            hist = scd2_merge(prev_hist, prev_log, batch.select(*cols), key, tracked)
        write_layer(batch, f"{state}/log", partition_by=[batch_col])
        hist_path = f"{state}/historico/lote={b}"
        hist.write.mode("overwrite").parquet(hist_path)
        write_text(spark, f"{state}/_ultimo", f"{b}\n{hist_path}")
        last = b
    return spark.read.parquet(hist_path)
