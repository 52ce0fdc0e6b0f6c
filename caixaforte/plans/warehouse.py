"""The trusted layer, built from the raw tables of one warehouse folder.

``Warehouse`` is a lazy, memoized set of DataFrames: each property declares
one table of the trusted layer (or its quarantine) and Spark only runs what a
job finally asks for. Every operator is a shuffle by natural key or a join
with a small, size-checked dimension.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.functions import (
    blank_to_null, clean_description, natural_key, normalize_document, normalize_label, parse_date,
    parse_money, split_address, split_contact, standardize_enum, strip_ws,
)
from caixaforte.operators.history import dedupe_latest, scd2_history
from caixaforte.operators.keys import assign_surrogate_keys
from caixaforte.operators.lookups import (
    attach_fx_rate, broadcast_if_small, daily_rates, lookup_key_as_of, resolve_department,
)
from caixaforte.operators.quality import validate
from caixaforte.session import materialize
from caixaforte.sources.raw import RawTables
from caixaforte.specs import BASE_CURRENCY, UNKNOWN_CURRENCY, UNKNOWN_KEY

AREA_TRACKED = ["codigo_area", "nome_area", "gestor_responsavel", "email_gestor"]
PARTNER_TRACKED = ["nome_fornecedor", "tipo_fornecedor", "documento", "contato_email", "contato_telefone",
                   "endereco", "pais", "estado", "cidade"]
CATEGORY_TRACKED = ["nome_categoria", "tipo_categoria", "codigo_contabil"]
EMPLOYEE_TRACKED = ["nome", "cpf", "cargo", "area_natural", "data_admissao", "tipo_contrato"]
LINEAGE_KEEP = ["ingestion_id", "ingestion_ts", "row_seq", "source_system"]

# Settlement tables: raw table, id, date, amount and method columns, and the
# names they take in the trusted layer.
SETTLEMENTS = {
    "pagamento": dict(table="raw_pagamentos", raw_id="id_pagamento_raw", nat="id_pagamento_natural",
                      date="data_pagamento", value="valor_pago", method="metodo_pagamento",
                      sk="pagamento_sk"),
    "recebimento": dict(table="raw_recebimentos", raw_id="id_recebimento_raw", nat="id_recebimento_natural",
                        date="data_recebimento", value="valor_recebido", method="metodo_recebimento",
                        sk="recebimento_sk"),
}


class Warehouse:
    """Trusted tables derived from ``{root}/{raw table}.parquet``.

    ``landed_before`` gives the warehouse as it stood when only rows landed
    before that instant were known. ``number_keys`` gives rows their
    surrogate keys; the default numbers them afresh.
    """

    def __init__(self, spark: SparkSession, root: str, landed_before: str | None = None,
                 number_keys: Callable[[DataFrame, list[str], str], DataFrame] = assign_surrogate_keys):
        self.number_keys = number_keys
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root, landed_before)
        self._linked: dict[str, DataFrame] = {}

    # ------------------------------------------------------------------ areas
    @cached_property
    def _areas_checked(self) -> tuple[DataFrame, DataFrame]:
        r = self.raw.distinct_rows("raw_areas")
        c = r.select(
            natural_key(F.col("id_area_raw")).alias("id_area_natural"),
            F.upper(blank_to_null(F.col("codigo_area"))).alias("codigo_area"),
            blank_to_null(F.col("nome_area")).alias("nome_area"),
            blank_to_null(F.col("gestor_responsavel")).alias("gestor_responsavel"),
            blank_to_null(F.col("email_gestor")).alias("email_gestor"),
            *LINEAGE_KEEP)
        return validate(c, [("id_ausente", F.col("id_area_natural").isNull()),
                            ("codigo_ausente", F.col("codigo_area").isNull()),
                            ("nome_ausente", F.col("nome_area").isNull())])

    @cached_property
    def areas(self) -> DataFrame:
        """Type-2 history of departments (trusted.areas), without the unknown member."""
        versions = scd2_history(self._areas_checked[0], "id_area_natural", AREA_TRACKED)
        return materialize(self.number_keys(versions, ["id_area_natural", "vigencia_inicio"], "area_sk"))

    @property
    def area_rejects(self) -> DataFrame:
        return self._areas_checked[1]

    # --------------------------------------------------------------- partners
    @cached_property
    def _partners_checked(self) -> tuple[DataFrame, DataFrame]:
        r = self.raw.distinct_rows("raw_parceiros")
        doc, _ = normalize_document(F.col("cnpj_cpf"))
        email, phone = split_contact(F.col("contato"))
        city, state, country = split_address(F.col("endereco"))
        c = r.select(
            natural_key(F.col("id_fornecedor_raw")).alias("id_parceiro_natural"),
            blank_to_null(F.col("nome_fornecedor")).alias("nome_fornecedor"),
            standardize_enum(F.col("tipo_fornecedor"), "tipo_fornecedor").alias("tipo_fornecedor"),
            doc.alias("documento"), email.alias("contato_email"), phone.alias("contato_telefone"),
            blank_to_null(F.col("endereco")).alias("endereco"), country.alias("pais"), state.alias("estado"),
            city.alias("cidade"), *LINEAGE_KEEP)
        return validate(c, [("id_ausente", F.col("id_parceiro_natural").isNull()),
                            ("nome_ausente", F.col("nome_fornecedor").isNull()),
                            ("tipo_invalido", F.col("tipo_fornecedor").isNull())])

    @cached_property
    def credit_profiles(self) -> DataFrame:
        p = self.raw.table("perfil_credito")
        return p.select(natural_key(F.col("id_fornecedor_raw")).alias("id_parceiro_natural"),
                        "data_referencia",
                        blank_to_null(F.col("setor_atuacao")).alias("setor_atuacao"),
                        F.upper(blank_to_null(F.col("rating_credito"))).alias("rating_credito"),
                        F.col("prazo_medio").cast("int").alias("prazo_medio"))

    @cached_property
    def partners(self) -> DataFrame:
        """Type-2 history of customers and suppliers (trusted.fornecedores_clientes).

        Credit attributes come from the profile latest on or before the
        version start, else the partner's earliest profile.
        """
        versions = materialize(scd2_history(self._partners_checked[0], "id_parceiro_natural", PARTNER_TRACKED))
        prof = self.credit_profiles
        v = versions.select("id_parceiro_natural", "vigencia_inicio")
        j = v.join(prof, "id_parceiro_natural")
        days = F.datediff(F.col("data_referencia"), F.lit("1900-01-01").cast("date"))
        score = F.when(F.col("data_referencia") <= F.col("vigencia_inicio"), days).otherwise(-days - 10_000_000)
        best = j.groupBy("id_parceiro_natural", "vigencia_inicio").agg(
            F.max(F.struct(score.alias("_s"), "setor_atuacao", "rating_credito", "prazo_medio")).alias("_p"))
        best = best.select("id_parceiro_natural", "vigencia_inicio", "_p.setor_atuacao", "_p.rating_credito",
                           "_p.prazo_medio")
        enriched = versions.join(best, ["id_parceiro_natural", "vigencia_inicio"], "left")
        keyed = self.number_keys(enriched, ["id_parceiro_natural", "vigencia_inicio"], "parceiro_sk")
        return materialize(keyed.select("parceiro_sk", "id_parceiro_natural", *PARTNER_TRACKED, "setor_atuacao",
                                        "rating_credito", "prazo_medio", "vigencia_inicio", "vigencia_fim",
                                        "is_current"))

    @property
    def partner_rejects(self) -> DataFrame:
        return self._partners_checked[1]

    # ------------------------------------------------------------- categories
    @cached_property
    def _categories_checked(self) -> tuple[DataFrame, DataFrame]:
        r = self.raw.distinct_rows("raw_categorias")
        c = r.select(
            natural_key(F.col("id_categoria_raw")).alias("id_categoria_natural"),
            blank_to_null(F.col("nome_categoria")).alias("nome_categoria"),
            standardize_enum(F.col("tipo_categoria"), "tipo_categoria").alias("tipo_categoria"),
            strip_ws(F.col("codigo_contabil")).alias("codigo_contabil"), *LINEAGE_KEEP)
        return validate(c, [
            ("id_ausente", F.col("id_categoria_natural").isNull()),
            ("nome_ausente", F.col("nome_categoria").isNull()),
            ("tipo_invalido", F.col("tipo_categoria").isNull()),
            ("codigo_invalido", ~F.coalesce(F.col("codigo_contabil").rlike(r"^[0-9]\.[0-9]\.[0-9]{2}$"),
                                            F.lit(False)))])

    @cached_property
    def categories(self) -> DataFrame:
        """Type-2 history of accounting categories (trusted.categorias_contabeis)."""
        versions = scd2_history(self._categories_checked[0], "id_categoria_natural", CATEGORY_TRACKED)
        return materialize(self.number_keys(versions, ["id_categoria_natural", "vigencia_inicio"],
                                                 "categoria_sk"))

    @property
    def category_rejects(self) -> DataFrame:
        return self._categories_checked[1]

    # -------------------------------------------------------------- employees
    @cached_property
    def _employees_checked(self) -> tuple[DataFrame, DataFrame]:
        r = self.raw.distinct_rows("raw_funcionarios")
        doc, kind = normalize_document(F.col("cpf"))
        c = r.select(
            natural_key(F.col("id_funcionario_raw")).alias("id_funcionario_natural"),
            blank_to_null(F.col("nome")).alias("nome"),
            F.when(kind == "CPF", doc).alias("cpf"),
            blank_to_null(F.col("cargo")).alias("cargo"),
            parse_date(F.col("data_admissao")).alias("data_admissao"),
            standardize_enum(F.col("tipo_contrato"), "tipo_contrato").alias("tipo_contrato"),
            "departamento", "salario", *LINEAGE_KEEP)
        c = resolve_department(c, "departamento", self.areas)
        return validate(c, [
            ("id_ausente", F.col("id_funcionario_natural").isNull()),
            ("nome_ausente", F.col("nome").isNull()),
            ("cpf_invalido", F.col("cpf").isNull()),
            ("cargo_ausente", F.col("cargo").isNull()),
            ("data_admissao_invalida", F.col("data_admissao").isNull()),
            ("contrato_invalido", F.col("tipo_contrato").isNull()),
            ("departamento_nao_resolvido", ~F.col("metodo").isin("codigo", "nome"))])

    @cached_property
    def employees(self) -> DataFrame:
        """Type-2 history of employees (trusted.funcionarios), each version
        pointing at the department version valid on its start."""
        versions = scd2_history(self._employees_checked[0], "id_funcionario_natural", EMPLOYEE_TRACKED)
        v = lookup_key_as_of(versions, "area_natural", "vigencia_inicio", self.areas, "id_area_natural",
                             ["area_sk"], small=True).drop("_found")
        v = v.withColumn("data_demissao", F.lit(None).cast("date")) \
            .withColumn("status_funcionario", F.lit("ATIVO"))
        keyed = self.number_keys(v, ["id_funcionario_natural", "vigencia_inicio"], "funcionario_sk")
        return materialize(keyed.select(
            "funcionario_sk", "id_funcionario_natural", "nome", "cpf", "cargo", "area_natural", "area_sk",
            "data_admissao", "data_demissao", "status_funcionario", "tipo_contrato", "vigencia_inicio",
            "vigencia_fim", "is_current"))

    @property
    def employee_rejects(self) -> DataFrame:
        return self._employees_checked[1]

    # ------------------------------------------------------------- currencies
    @cached_property
    def currencies(self) -> DataFrame:
        """Currencies overwritten in place from their change feed (type 1):
        one row per ISO code with the attributes of its latest change."""
        m = self.raw.table("moedas")
        c = m.select(F.upper(strip_ws(F.col("codigo_iso"))).alias("codigo_iso"),
                     strip_ws(F.col("nome_moeda")).alias("nome_moeda"),
                     strip_ws(F.col("simbolo")).alias("simbolo"),
                     strip_ws(F.col("pais_referencia")).alias("pais_referencia"), "alterado_em") \
            .filter(F.col("codigo_iso").rlike("^[A-Z]{3}$"))
        per = c.groupBy("codigo_iso").agg(
            F.max(F.struct("alterado_em", "nome_moeda", "simbolo", "pais_referencia")).alias("_l"),
            F.min("alterado_em").alias("criado_em"), F.max("alterado_em").alias("atualizado_em"))
        per = per.select("codigo_iso", "_l.nome_moeda", "_l.simbolo", "_l.pais_referencia", "criado_em",
                         "atualizado_em")
        seeded = per.withColumn("moeda_sk", F.when(F.col("codigo_iso") == UNKNOWN_CURRENCY,
                                                   F.lit(UNKNOWN_KEY).cast("bigint")))
        known = seeded.filter(F.col("moeda_sk").isNotNull())
        fresh = self.number_keys(seeded.filter(F.col("moeda_sk").isNull()).drop("moeda_sk"),
                                      ["codigo_iso"], "moeda_sk")
        return materialize(known.unionByName(fresh.select(*known.columns)).select(
            "moeda_sk", "codigo_iso", "nome_moeda", "simbolo", "pais_referencia", "criado_em", "atualizado_em"))

    # ------------------------------------------------------------ transactions
    @cached_property
    def transactions_latest(self) -> DataFrame:
        """Latest raw row per (source_system, id_transacao_natural)."""
        r = self.raw.table("raw_transacoes") \
            .withColumn("id_transacao_natural", natural_key(F.col("id_transacao_raw"))) \
            .filter(F.col("id_transacao_natural").isNotNull())
        return dedupe_latest(r, ["source_system", "id_transacao_natural"])

    @cached_property
    def _transactions_looked_up(self) -> DataFrame:
        """All landed transactions, typed, once: their keys, the accepted and
        the rejected rows are all taken from here."""
        return materialize(self.look_up_transactions(self.transactions_latest))

    @cached_property
    def _transactions_checked(self) -> tuple[DataFrame, DataFrame]:
        return split_transactions(self._transactions_looked_up)

    def check_transactions(self, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Type and validate latest raw transaction rows against this
        warehouse's dimensions: (accepted, rejected with reasons)."""
        return split_transactions(self.look_up_transactions(latest))

    def look_up_transactions(self, latest: DataFrame) -> DataFrame:
        """Typed rows of latest raw transactions with their dimension keys and
        rate, and whether each dimension was found."""
        t = latest.select(
            "source_system", "id_transacao_natural", "ingestion_id", "ingestion_ts",
            parse_date(F.col("data_transacao")).alias("data_transacao"),
            parse_date(F.col("data_competencia")).alias("data_competencia"),
            parse_money(F.col("valor_bruto")).alias("valor_bruto"),
            parse_money(F.col("valor_liquido")).alias("valor_liquido"),
            standardize_enum(F.col("tipo_transacao"), "tipo_transacao").alias("tipo_transacao"),
            standardize_enum(F.col("status_pagamento"), "status_pagamento").alias("status_pagamento"),
            normalize_label(F.col("forma_pagamento")).alias("forma_pagamento"),
            natural_key(F.col("id_area_raw")).alias("id_area_natural"),
            natural_key(F.col("id_fornecedor_raw")).alias("id_parceiro_natural"),
            natural_key(F.col("id_categoria_raw")).alias("id_categoria_natural"),
            F.upper(strip_ws(F.col("moeda"))).alias("_moeda"),
            clean_description(F.col("descricao")).alias("descricao_limpa"))
        cur = broadcast_if_small(self.currencies.select(F.col("codigo_iso").alias("_moeda"),
                                                        F.col("moeda_sk")))
        t = t.join(cur, "_moeda", "left") \
            .withColumn("codigo_iso", F.when(F.col("moeda_sk").isNotNull(), F.col("_moeda"))
                        .otherwise(F.lit(UNKNOWN_CURRENCY))) \
            .withColumn("moeda_sk", F.coalesce("moeda_sk", F.lit(UNKNOWN_KEY).cast("bigint"))).drop("_moeda")
        t = lookup_key_as_of(t, "id_area_natural", "data_transacao", self.areas, "id_area_natural",
                             ["area_sk"], small=True, keep_unmatched_day=True, found="_area_ok")
        t = lookup_key_as_of(t, "id_categoria_natural", "data_transacao", self.categories,
                             "id_categoria_natural", ["categoria_sk"], small=True, keep_unmatched_day=True,
                             found="_categoria_ok")
        t = lookup_key_as_of(t, "id_parceiro_natural", "data_transacao", self.partners, "id_parceiro_natural",
                             ["parceiro_sk"], keep_unmatched_day=True, found="_parceiro_ok")
        return attach_fx_rate(t, self.rate_grid, "codigo_iso", "data_transacao", BASE_CURRENCY, UNKNOWN_CURRENCY)

    @cached_property
    def rate_grid(self) -> DataFrame:
        """Dense daily exchange rates (see ``daily_rates``), computed once."""
        return materialize(daily_rates(self.raw.table("cotacoes_cambio")))

    @cached_property
    def transaction_keys(self) -> DataFrame:
        """transacao_sk per (source_system, id_transacao_natural) of every
        landed key; rejected keys leave unused numbers."""
        keys = self._transactions_looked_up.select("source_system", "id_transacao_natural")
        return self.number_keys(keys, ["source_system", "id_transacao_natural"], "transacao_sk")

    @cached_property
    def transactions(self) -> DataFrame:
        """Accepted transactions (trusted.transacoes_financeiras) with the
        dimension keys valid on the transaction date."""
        acc = self._transactions_checked[0]
        return materialize(trusted_transaction_rows(
            acc.join(self.transaction_keys, ["source_system", "id_transacao_natural"])))

    @property
    def transaction_rejects(self) -> DataFrame:
        return self._transactions_checked[1]

    # ------------------------------------------------------------- settlements
    @cached_property
    def _parents(self) -> DataFrame:
        return parents_of(self.transactions)

    def settlements_latest(self, kind: str) -> DataFrame:
        s = SETTLEMENTS[kind]
        r = self.raw.table(s["table"]).withColumn(s["nat"], natural_key(F.col(s["raw_id"]))) \
            .filter(F.col(s["nat"]).isNotNull())
        return dedupe_latest(r, ["source_system", s["nat"]])

    def _settlements_linked(self, kind: str) -> DataFrame:
        """All landed settlements of ``kind``, typed and linked, once: their keys,
        the accepted, held and rejected rows are all taken from here."""
        if kind not in self._linked:
            self._linked[kind] = materialize(link_settlements(kind, self.settlements_latest(kind), self._parents))
        return self._linked[kind]

    def settlements(self, kind: str) -> DataFrame:
        """Accepted settlements of ``kind`` ('pagamento' or 'recebimento')
        with their parent's keys, currency and dates."""
        s = SETTLEMENTS[kind]
        linked = self._settlements_linked(kind)
        acc = split_settlements(kind, linked)[0]
        keys = self.number_keys(linked.select("source_system", s["nat"]), ["source_system", s["nat"]], s["sk"])
        acc = acc.join(keys, ["source_system", s["nat"]])
        return acc.select(
            s["sk"], "source_system", s["nat"], "id_transacao_natural", s["date"], s["value"], s["method"],
            F.col("_p.codigo_iso").alias("codigo_iso"), "comprovante",
            F.col("_p.transacao_sk").alias("transacao_sk"), F.col("_p.moeda_sk").alias("moeda_sk"),
            F.col("_p.source_system").alias("source_system_pai"),
            F.col("_p.id_area_natural").alias("id_area_natural"),
            F.col("_p.id_parceiro_natural").alias("id_parceiro_natural"),
            F.col("_p.parceiro_sk").alias("parceiro_sk"),
            F.col("_p.funcionario_sk").alias("funcionario_sk"),
            F.col("_p.data_transacao").alias("data_transacao"),
            F.col("_p.tipo_transacao").alias("tipo_transacao"),
            F.col("_p.taxa_cambio").alias("taxa_cambio"), "ingestion_id", "ingestion_ts")

    def settlement_orphans(self, kind: str) -> DataFrame:
        """Valid settlements whose transaction has not arrived (held for retry)."""
        return split_settlements(kind, self._settlements_linked(kind))[1]

    def settlement_rejects(self, kind: str) -> DataFrame:
        return split_settlements(kind, self._settlements_linked(kind))[2]

    @cached_property
    def payments(self) -> DataFrame:
        return materialize(self.settlements("pagamento"))

    @cached_property
    def receipts(self) -> DataFrame:
        return materialize(self.settlements("recebimento"))

    # ---------------------------------------------------------------- ledger
    @cached_property
    def cash_movements(self) -> DataFrame:
        return cash_ledger(self.receipts, self.payments)


def split_transactions(looked_up: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate typed transactions: (accepted, rejected with reasons)."""
    rules = [
        ("data_transacao_invalida", F.col("data_transacao").isNull()),
        ("data_competencia_invalida", F.col("data_competencia").isNull()),
        ("valor_bruto_invalido", F.col("valor_bruto").isNull()),
        ("valor_liquido_invalido", F.col("valor_liquido").isNull()),
        ("tipo_invalido", F.col("tipo_transacao").isNull()),
        ("status_invalido", F.col("status_pagamento").isNull()),
        ("forma_ausente", F.col("forma_pagamento").isNull()),
        ("area_desconhecida", ~F.col("_area_ok")),
        ("parceiro_desconhecido", ~F.col("_parceiro_ok")),
        ("categoria_desconhecida", ~F.col("_categoria_ok")),
    ]
    accepted, rejected = validate(looked_up, rules)
    drop = ["_area_ok", "_categoria_ok", "_parceiro_ok"]
    return accepted.drop(*drop), rejected.drop(*drop)


def cash_ledger(receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """One signed cash ledger: receipts in (entrada), payments out (saida),
    each with the parent's area and currency on its own settlement date."""
    rec = receipts.select(
        F.lit("entrada").alias("kind"), "source_system", F.col("id_recebimento_natural").alias("id_liquidacao"),
        F.col("data_recebimento").alias("data"), "id_area_natural", "codigo_iso",
        F.col("valor_recebido").alias("valor"), F.col("metodo_recebimento").alias("metodo"),
        "id_transacao_natural", "data_transacao", "id_parceiro_natural")
    pay = payments.select(
        F.lit("saida").alias("kind"), "source_system", F.col("id_pagamento_natural").alias("id_liquidacao"),
        F.col("data_pagamento").alias("data"), "id_area_natural", "codigo_iso",
        (-F.col("valor_pago")).cast("decimal(18,2)").alias("valor"), F.col("metodo_pagamento").alias("metodo"),
        "id_transacao_natural", "data_transacao", "id_parceiro_natural")
    return rec.unionByName(pay)


def parents_of(transactions: DataFrame) -> DataFrame:
    """Accepted transactions reduced to one row per natural id, so that
    linking settlements never fans out: n_pais counts the candidates."""
    return transactions.groupBy("id_transacao_natural").agg(
        F.count(F.lit(1)).alias("n_pais"),
        F.min(F.struct("source_system", "transacao_sk", "codigo_iso", "moeda_sk", "id_area_natural",
                       "id_parceiro_natural", "funcionario_sk", "data_transacao", "tipo_transacao",
                       "taxa_cambio", "status_pagamento", "parceiro_sk")).alias("_p"))


def check_settlements(kind: str, latest: DataFrame, parents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Type, validate and link latest settlement rows of ``kind``:
    (accepted with one parent, valid orphans, rejected with reasons)."""
    return split_settlements(kind, link_settlements(kind, latest, parents))


def link_settlements(kind: str, latest: DataFrame, parents: DataFrame) -> DataFrame:
    """Typed rows of latest settlements of ``kind`` with their transaction, if it has arrived."""
    s = SETTLEMENTS[kind]
    typed = latest.select(
        "source_system", s["nat"], "ingestion_id", "ingestion_ts",
        natural_key(F.col("id_transacao_raw")).alias("id_transacao_natural"),
        parse_date(F.col(s["date"])).alias(s["date"]),
        parse_money(F.col(s["value"])).alias(s["value"]),
        normalize_label(F.col(s["method"])).alias(s["method"]),
        blank_to_null(F.col("comprovante")).alias("comprovante"))
    return typed.join(parents, "id_transacao_natural", "left") \
        .withColumn("n_pais", F.coalesce("n_pais", F.lit(0)).cast("bigint"))


def split_settlements(kind: str, linked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate linked settlements: (accepted with one parent, valid orphans, rejected with reasons)."""
    s = SETTLEMENTS[kind]
    rules = [
        ("data_invalida", F.col(s["date"]).isNull()),
        ("valor_invalido", F.col(s["value"]).isNull()),
        ("metodo_ausente", F.col(s["method"]).isNull()),
        ("transacao_ausente", F.col("id_transacao_natural").isNull()),
        ("varios_pais", F.col("n_pais") > 1),
    ]
    valid, rejected = validate(linked, rules)
    accepted = valid.filter(F.col("n_pais") == 1)
    orphans = valid.filter(F.col("n_pais") == 0)
    return accepted, orphans, rejected


TRUSTED_TRANSACTION_COLUMNS = [
    "transacao_sk", "source_system", "id_transacao_natural", "id_area_natural", "id_parceiro_natural",
    "id_categoria_natural", "area_sk", "parceiro_sk", "categoria_sk", "funcionario_sk", "moeda_sk", "codigo_iso",
    "data_transacao", "data_competencia", "valor_bruto", "valor_liquido", "data_cotacao", "taxa_cambio",
    "tipo_transacao", "forma_pagamento", "status_pagamento", "status_contabil", "numero_documento",
    "descricao_limpa", "ingestion_id", "ingestion_ts"]


def trusted_transaction_rows(accepted: DataFrame) -> DataFrame:
    """Accepted, keyed transaction rows in the trusted layout."""
    return accepted.withColumn("funcionario_sk", F.lit(UNKNOWN_KEY).cast("bigint")) \
        .withColumn("status_contabil", F.lit("Lançado")) \
        .withColumn("numero_documento", F.lit(None).cast("string")) \
        .select(*TRUSTED_TRANSACTION_COLUMNS)
