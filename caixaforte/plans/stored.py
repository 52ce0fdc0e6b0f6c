"""Layers as stored tables that each load builds on.

Every load writes its tables into a folder of its own. A small numbered file,
the manifest, then makes that folder the current one; a load that fails
before leaves no trace in what readers see, and earlier loads stay readable.

Surrogate keys live in a registry: each load adds the keys it has given to
new natural keys, so a stored key never moves, whatever lands later. Rows keep
their creation time, and their time of change if nothing changed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.operators.keys import assign_surrogate_keys
from caixaforte.plans.nightly import Batch, unknown_area, unknown_employee, with_audit
from caixaforte.plans.warehouse import AREA_TRACKED, CATEGORY_TRACKED, EMPLOYEE_TRACKED, PARTNER_TRACKED, SETTLEMENTS, Warehouse
from caixaforte.session import materialize
from caixaforte.sources.layers import commit_text, conform, list_children, path_exists, read_text, write_layer
from caixaforte.specs import LAYERS, LINEAGE

KEYS_PER_BUCKET = 1_000_000

# Trusted tables: surrogate key, natural key.
TRUSTED_KEYS = {
    "areas": ("area_sk", ["id_area_natural", "vigencia_inicio"]),
    "fornecedores_clientes": ("parceiro_sk", ["id_parceiro_natural", "vigencia_inicio"]),
    "categorias_contabeis": ("categoria_sk", ["id_categoria_natural", "vigencia_inicio"]),
    "moedas": ("moeda_sk", ["codigo_iso"]),
    "funcionarios": ("funcionario_sk", ["id_funcionario_natural", "vigencia_inicio"]),
    "transacoes_financeiras": ("transacao_sk", ["source_system", "id_transacao_natural"]),
    "pagamentos": ("pagamento_sk", ["source_system", "id_pagamento_natural"]),
    "recebimentos": ("recebimento_sk", ["source_system", "id_recebimento_natural"]),
}
# What a trusted row says, beside its keys: the columns that count as a change.
_VALIDITY = ["vigencia_fim", "is_current"]
TRUSTED_VALUES = {
    "areas": AREA_TRACKED + _VALIDITY,
    "fornecedores_clientes": PARTNER_TRACKED + ["setor_atuacao", "rating_credito", "prazo_medio"] + _VALIDITY,
    "categorias_contabeis": CATEGORY_TRACKED + _VALIDITY,
    "moedas": ["nome_moeda", "simbolo", "pais_referencia", "criado_em", "atualizado_em"],
    "funcionarios": EMPLOYEE_TRACKED + ["data_demissao", "status_funcionario"] + _VALIDITY,
    "transacoes_financeiras": ["id_area_natural", "id_parceiro_natural", "id_categoria_natural", "codigo_iso", "data_transacao", "data_competencia",
                               "valor_bruto", "valor_liquido", "taxa_cambio", "tipo_transacao", "forma_pagamento", "status_pagamento",
                               "status_contabil", "numero_documento", "descricao_limpa"],
} | {f"{kind}s": ["id_transacao_natural", s["date"], s["value"], s["method"], "codigo_iso", "comprovante"] for kind, s in SETTLEMENTS.items()}
AUDIT = ["etl_batch_id", "criado_em", "atualizado_em"]


class StoredLayer:
    """The loads of one layer folder, by their number from 1 on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        done = sorted(n for n in list_children(spark, f"{self.path}/cargas") if n.endswith(".json"))
        self.loads = [json.loads(read_text(spark, f"{self.path}/cargas/{n}")) for n in done]

    def table(self, name: str, load: int = -1) -> DataFrame | None:
        """A table as load number ``load`` left it, by default the last one; None before the first load."""
        if not self.loads:
            return None
        return self.spark.read.parquet(f"{self.loads[load - 1 if load > 0 else load]['pasta']}/{name}")

    def new_folder(self) -> str:
        return f"{self.path}/dados/{uuid.uuid4().hex}"

    def commit(self, folder: str, batch: Batch) -> None:
        """Make ``folder`` the current load. Of two loads at once, the later one fails."""
        load = {"pasta": folder, "lote": batch.batch_id}
        commit_text(self.spark, f"{self.path}/cargas/{len(self.loads) + 1:08d}.json", json.dumps(load))
        self.loads.append(load)


class KeyRegistry:
    """Gives stored natural keys their stored surrogate keys and new ones the
    numbers after them. Only new keys are numbered and written."""

    def __init__(self, layer: StoredLayer, folder: str):
        self.layer, self.folder = layer, folder

    def __call__(self, df: DataFrame, key: Sequence[str], sk: str) -> DataFrame:
        spark, folders = self.layer.spark, [f"{load['pasta']}/_chaves/{sk}" for load in self.layer.loads]
        folders = [f for f in folders if path_exists(spark, f)]
        df, last = materialize(df), 0
        fresh = df.select(*key).distinct()
        if folders:
            stored = spark.read.parquet(*folders)
            last = stored.agg(F.max(sk)).first()[0] or 0
            fresh = fresh.join(stored, list(key), "left_anti")
        fresh = materialize(fresh)
        buckets = fresh.count() // KEYS_PER_BUCKET + 1
        numbered = assign_surrogate_keys(fresh, key, sk, start_after=last, buckets=buckets, materialized=True)
        numbered.write.parquet(f"{self.folder}/_chaves/{sk}")
        return df.join(spark.read.parquet(*folders, f"{self.folder}/_chaves/{sk}"), list(key))


def keep_audit(rows: DataFrame, stored: DataFrame | None, sk: str, columns: str, batch: Batch) -> DataFrame:
    """``rows`` with the declared ``columns`` and the audit block. Stored rows
    keep ``criado_em``, and the rest of the block too unless their own values
    changed; a newer delivery of the same values is no change. Audit columns
    that the rows bring along are values like others."""
    given = [c for c in AUDIT if c not in rows.columns]
    rows = conform(with_audit(rows, batch), columns)
    if stored is None:
        return rows
    compared = [c for c in rows.columns if c not in given + LINEAGE or c == "source_system"]
    before = stored.select(F.col(sk).alias("_sk"), F.struct(*compared).alias("_row"), F.struct(*given).alias("_audit"))
    joined = rows.join(before, F.col(sk) == F.col("_sk"), "left")
    same = F.struct(*compared).eqNullSafe(F.col("_row"))
    kept = {c: F.when(same, F.col(f"_audit.{c}")).otherwise(F.col(c)) for c in given}
    if "criado_em" in given:
        kept["criado_em"] = F.coalesce(F.col("_audit.criado_em"), F.col("criado_em"))
    return joined.select(*[kept.get(c, F.col(c)).alias(c) for c in rows.columns])


def load_trusted_layer(spark: SparkSession, root: str, path: str, batch: Batch, landed_before: str | None = None) -> StoredLayer:
    """Load the raw tables under ``root`` into the trusted layer stored at
    ``path``, on top of its earlier loads.

    Rejected rows are written to ``quarentena`` with their reasons, and
    settlements without a transaction to ``retentativa``; both are judged
    again by every later load. A load whose batch is already the current one
    changes nothing."""
    layer = StoredLayer(spark, path)
    if layer.loads and layer.loads[-1]["lote"] == batch.batch_id:
        return layer
    folder = layer.new_folder()
    w = Warehouse(spark, root, landed_before, KeyRegistry(layer, folder))
    currencies = w.currencies.withColumn("vigencia_inicio", F.to_date("criado_em")).withColumn("vigencia_fim", F.lit(None).cast("date"))
    tables = {
        "areas": w.areas.unionByName(unknown_area(spark), allowMissingColumns=True),
        "fornecedores_clientes": w.partners,
        "categorias_contabeis": w.categories,
        "moedas": currencies.withColumn("is_current", F.lit(True)),
        "funcionarios": w.employees.unionByName(unknown_employee(spark), allowMissingColumns=True),
        "transacoes_financeiras": w.transactions,
        "pagamentos": w.payments,
        "recebimentos": w.receipts,
    }
    for name, rows in tables.items():
        write_layer(keep_audit(rows, layer.table(name), TRUSTED_KEYS[name][0], LAYERS["trusted"][name][1], batch), f"{folder}/{name}")
    rejects = {"areas": w.area_rejects, "fornecedores_clientes": w.partner_rejects, "categorias_contabeis": w.category_rejects,
               "funcionarios": w.employee_rejects, "transacoes_financeiras": w.transaction_rejects}
    for kind in SETTLEMENTS:
        rejects[f"{kind}s"] = w.settlement_rejects(kind)
        write_layer(w.settlement_orphans(kind), f"{folder}/retentativa/{kind}s")
    for name, rows in rejects.items():
        write_layer(rows, f"{folder}/quarentena/{name}")
    layer.commit(folder, batch)
    return layer
