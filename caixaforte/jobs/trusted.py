"""Jobs of the trusted layer: loads, history, keys and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.functions import natural_key, parse_date, standardize_enum
from caixaforte.operators.history import scd2_history
from caixaforte.operators.keys import assign_surrogate_keys as assign_keys
from caixaforte.operators.lookups import lookup_current_key as current_key, lookup_key_as_of as key_as_of
from caixaforte.operators.lookups import resolve_department
from caixaforte.plans import reports
from caixaforte.plans.postings import complete_postings
from caixaforte.plans.warehouse import Warehouse
from caixaforte.sources.raw import RawTables

RAW_PARTNER_TRACKED = ["nome_fornecedor", "tipo_fornecedor", "cnpj_cpf", "contato", "endereco"]


def dedupe_latest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed row per (source_system, natural transaction id)."""
    w = Warehouse(spark, root)
    return w.transactions_latest.select("source_system", "id_transacao_natural", "ingestion_id", "ingestion_ts",
                                        "status_pagamento", "valor_liquido", "data_transacao")


def load_trusted_areas(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of departments."""
    return Warehouse(spark, root).areas.select(
        "area_sk", "id_area_natural", "codigo_area", "nome_area", "gestor_responsavel", "email_gestor",
        "vigencia_inicio", "vigencia_fim", "is_current")


def load_trusted_partners(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of customers and suppliers with credit attributes."""
    return Warehouse(spark, root).partners


def load_trusted_categories(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of accounting categories."""
    return Warehouse(spark, root).categories.select(
        "categoria_sk", "id_categoria_natural", "nome_categoria", "tipo_categoria", "codigo_contabil",
        "vigencia_inicio", "vigencia_fim", "is_current")


def load_trusted_employees(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of employees with their resolved department."""
    return Warehouse(spark, root).employees.select(
        "funcionario_sk", "id_funcionario_natural", "nome", "cpf", "cargo", "area_natural", "data_admissao",
        "data_demissao", "status_funcionario", "tipo_contrato", "vigencia_inicio", "vigencia_fim", "is_current")


def load_trusted_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Currencies, one current row per ISO code (type 1)."""
    return Warehouse(spark, root).currencies


def load_trusted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, typed and keyed transactions."""
    return Warehouse(spark, root).transactions.select(
        "transacao_sk", "source_system", "id_transacao_natural", "id_area_natural", "id_parceiro_natural",
        "id_categoria_natural", "funcionario_sk", "codigo_iso", "data_transacao", "data_competencia",
        "valor_bruto", "valor_liquido", "taxa_cambio", "tipo_transacao", "forma_pagamento", "status_pagamento",
        "status_contabil", "numero_documento", "descricao_limpa")


def load_trusted_payments(spark: SparkSession, root: str) -> DataFrame:
    """Accepted payments linked to their transaction."""
    return Warehouse(spark, root).payments.select(
        "pagamento_sk", "source_system", "id_pagamento_natural", "id_transacao_natural", "data_pagamento",
        "valor_pago", "metodo_pagamento", "codigo_iso", "comprovante")


def load_trusted_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted receipts linked to their transaction."""
    return Warehouse(spark, root).receipts.select(
        "recebimento_sk", "source_system", "id_recebimento_natural", "id_transacao_natural", "data_recebimento",
        "valor_recebido", "metodo_recebimento", "codigo_iso", "comprovante")


def current_partners(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every partner."""
    return Warehouse(spark, root).partners.filter("is_current").select(
        "id_parceiro_natural", "nome_fornecedor", "tipo_fornecedor", "documento", "cidade", "estado",
        "rating_credito", "vigencia_inicio")


def partners_as_of(spark: SparkSession, root: str, day: str = "2024-06-30") -> DataFrame:
    """The partner dimension as it stood on ``day`` (end dates exclusive)."""
    d = F.lit(day).cast("date")
    p = Warehouse(spark, root).partners
    return p.filter((F.col("vigencia_inicio") <= d) & (F.col("vigencia_fim").isNull() | (d < F.col("vigencia_fim")))) \
        .select("id_parceiro_natural", "nome_fornecedor", "tipo_fornecedor", "documento", "cidade", "estado",
                "vigencia_inicio", "vigencia_fim")


def slice_transactions(spark: SparkSession, root: str, basis: str = "competencia", start: str = "2024-01-01",
                       end: str = "2024-04-01", kind: str = "DESPESA") -> DataFrame:
    """Accepted transactions in a date range of one basis, of one type."""
    tx = Warehouse(spark, root).transactions
    return reports.slice_transactions(tx, basis, start, end, kind).select(
        "source_system", "id_transacao_natural", "data_transacao", "data_competencia", "valor_liquido",
        "codigo_iso", "status_pagamento")


def lookup_current_key(spark: SparkSession, root: str) -> DataFrame:
    """Each deduplicated transaction with its partner's current version."""
    w = Warehouse(spark, root)
    t = w.transactions_latest.select("source_system", "id_transacao_natural",
                                     natural_key(F.col("id_fornecedor_raw")).alias("id_parceiro_natural"))
    j = current_key(t, "id_parceiro_natural", w.partners, "id_parceiro_natural",
                    ["vigencia_inicio", "nome_fornecedor"], prefix="_p_")
    return j.select("source_system", "id_transacao_natural", "id_parceiro_natural",
                    F.col("_p_vigencia_inicio").alias("parceiro_vigencia_inicio"),
                    F.col("_p_nome_fornecedor").alias("nome_parceiro"))


def lookup_key_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each deduplicated transaction with the department version valid on
    its transaction date."""
    w = Warehouse(spark, root)
    t = w.transactions_latest.select("source_system", "id_transacao_natural",
                                     natural_key(F.col("id_area_raw")).alias("id_area_natural"),
                                     parse_date(F.col("data_transacao")).alias("_dia"))
    j = key_as_of(t, "id_area_natural", "_dia", w.areas, "id_area_natural", ["vigencia_inicio", "gestor_responsavel"],
                  prefix="_a_", small=True)
    return j.select("source_system", "id_transacao_natural", "id_area_natural",
                    F.col("_a_vigencia_inicio").alias("area_vigencia_inicio"),
                    F.col("_a_gestor_responsavel").alias("gestor_responsavel"))


def resolve_departments(spark: SparkSession, root: str) -> DataFrame:
    """Employees' free-text department resolved to an area, by code then name."""
    w = Warehouse(spark, root)
    r = w.raw.distinct_rows("raw_funcionarios").select("ingestion_id", "departamento")
    return resolve_department(r, "departamento", w.areas).select("ingestion_id", "area_natural", "metodo")


def link_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Each raw payment and receipt with its parent among deduplicated
    transactions (many to one), settlements without parent kept."""
    w = Warehouse(spark, root)
    parents = w.transactions_latest.groupBy("id_transacao_natural").agg(
        F.count(F.lit(1)).alias("n_pais"),
        F.min(standardize_enum(F.col("tipo_transacao"), "tipo_transacao")).alias("_tipo"))
    out = None
    for kind, table in (("pagamento", "raw_pagamentos"), ("recebimento", "raw_recebimentos")):
        s = w.raw.distinct_rows(table).select(F.lit(kind).alias("kind"), "ingestion_id",
                                              natural_key(F.col("id_transacao_raw")).alias("id_transacao_natural"))
        out = s if out is None else out.unionByName(s)
    j = out.join(parents, "id_transacao_natural", "left")
    n = F.coalesce(F.col("n_pais"), F.lit(0)).cast("bigint")
    return j.select("kind", "ingestion_id", "id_transacao_natural", n.alias("n_pais"),
                    F.when(n == 1, F.col("_tipo")).alias("tipo_pai"))


def attach_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted transaction with the last quote on or before its date."""
    return Warehouse(spark, root).transactions.select("source_system", "id_transacao_natural", "codigo_iso",
                                                      "data_cotacao", "taxa_cambio")


def to_base_currency(spark: SparkSession, root: str) -> DataFrame:
    """Transaction amounts in reais, rounded once to cents."""
    tx = Warehouse(spark, root).transactions
    return reports.to_base_currency(tx, ["valor_bruto", "valor_liquido"]).select(
        "source_system", "id_transacao_natural", "valor_bruto_brl", "valor_liquido_brl")


def assign_surrogate_keys(spark: SparkSession, root: str, stored_before: str = "2024-01-01") -> DataFrame:
    """Dense partner keys: ids first landed before ``stored_before`` hold
    1..n in numeric order; later ids continue from n+1 in numeric order."""
    r = RawTables(spark, root).table("raw_parceiros").filter(F.col("id_fornecedor_raw").isNotNull())
    first = r.groupBy("id_fornecedor_raw").agg(F.min("ingestion_ts").alias("_first"))
    cut = F.lit(stored_before).cast("timestamp_ntz")
    stored = assign_keys(first.filter(F.col("_first") < cut), ["id_fornecedor_raw"], "parceiro_sk",
                         range_col="id_fornecedor_raw").withColumn("novo", F.lit(False))
    new = assign_keys(first.filter(F.col("_first") >= cut), ["id_fornecedor_raw"], "parceiro_sk",
                      start_after=stored.agg(F.max("parceiro_sk")), range_col="id_fornecedor_raw") \
        .withColumn("novo", F.lit(True))
    return stored.unionByName(new).select(natural_key(F.col("id_fornecedor_raw")).alias("id_parceiro_natural"),
                                          "parceiro_sk", "novo")


def partner_history_raw(raw: RawTables) -> DataFrame:
    """Partner versions from the raw change log, values as landed."""
    r = raw.distinct_rows("raw_parceiros").filter(F.col("id_fornecedor_raw").isNotNull()) \
        .withColumn("id_parceiro_natural", natural_key(F.col("id_fornecedor_raw")))
    return scd2_history(r, "id_parceiro_natural", RAW_PARTNER_TRACKED)


def scd2_history_partners(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every partner from the raw change log."""
    return partner_history_raw(RawTables(spark, root))


def employee_status(spark: SparkSession, root: str, day: str = "2025-06-30") -> DataFrame:
    """Employees valid on ``day`` with their status as of that day: INATIVO
    once the dismissal date has passed, else ATIVO."""
    e = Warehouse(spark, root).employees
    d = F.lit(day).cast("date")
    valid = e.filter((F.col("vigencia_inicio") <= d) & (F.col("vigencia_fim").isNull() | (d < F.col("vigencia_fim"))))
    status = F.when(F.col("data_demissao").isNotNull() & (F.col("data_demissao") <= d), "INATIVO").otherwise("ATIVO")
    return valid.select("id_funcionario_natural", "area_natural", "data_admissao", "data_demissao",
                        status.alias("status_funcionario"))


def load_posting_details(spark: SparkSession, root: str) -> DataFrame:
    """Responsible employee, their status on the day and invoice number of every trusted transaction."""
    w = Warehouse(spark, root)
    rows = complete_postings(w.transactions, w.raw.table("documentos_transacao"), w.raw.table("desligamentos"), w.employees)
    return rows.select("source_system", "id_transacao_natural", "id_funcionario_natural", "funcionario_vigencia_inicio", "data_demissao",
                       "status_funcionario", "numero_documento", "funcionario_sk")
