"""Publishing the refined star schema in one commit.

All ten tables are written to a folder that no reader sees yet, read back and
checked: required values, unique surrogate keys and every reference between
them. Only then does the folder become the published one, so reports never
see a fact without its dimension or half of a new load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from caixaforte.operators.quality import ValidationError
from caixaforte.plans import balances, refined
from caixaforte.plans.nightly import Batch
from caixaforte.plans.stored import KeyRegistry, StoredLayer, keep_audit
from caixaforte.plans.warehouse import cash_ledger
from caixaforte.sources.layers import write_layer
from caixaforte.specs import LAYERS, UNKNOWN_KEY

# Published dimensions: trusted table, surrogate key.
DIMENSIONS = {
    "dim_area": ("areas", "area_sk"),
    "dim_fornecedor_cliente": ("fornecedores_clientes", "parceiro_sk"),
    "dim_categoria_contabil": ("categorias_contabeis", "categoria_sk"),
    "dim_moeda": ("moedas", "moeda_sk"),
    "dim_funcionario": ("funcionarios", "funcionario_sk"),
}
# Facts: surrogate key, and the amount that control totals add up.
FACTS = {
    "fact_transacoes_financeiras": ("transacao_sk", "valor_liquido"),
    "fact_pagamentos": ("pagamento_sk", "valor_pago"),
    "fact_recebimentos": ("recebimento_sk", "valor_recebido"),
    "fact_saldos_diarios": ("saldo_sk", "entradas - saidas"),
}
PRIMARY_KEYS = {"dim_tempo": "tempo_sk"} | {t: sk for t, (_, sk) in DIMENSIONS.items()} | {t: sk for t, (sk, _) in FACTS.items()}
OWNERS = {sk: table for table, sk in PRIMARY_KEYS.items()}


def refined_tables(trusted: StoredLayer, calendar: DataFrame, number_keys: KeyRegistry) -> dict[str, DataFrame]:
    """The ten refined tables of the current trusted layer. Facts dated
    outside the calendar are left out, and so are settlements of such transactions."""
    tables = {"dim_tempo": calendar}
    for name, (source, _) in DIMENSIONS.items():
        tables[name] = refined.publish_dimension(trusted.table(source), source)
    transactions, _ = refined.in_calendar(trusted.table("transacoes_financeiras"), "data_transacao", calendar)
    tables["fact_transacoes_financeiras"] = transactions
    settled = {}
    for kind in ("pagamento", "recebimento"):
        settled[kind] = trusted.table(f"{kind}s")
        dated, _ = refined.in_calendar(settled[kind], f"data_{kind}", calendar)
        tables[f"fact_{kind}s"] = dated.join(transactions.select("transacao_sk"), "transacao_sk", "left_semi")
    daily = balances.daily_balances(balances.daily_flows(cash_ledger(settled["recebimento"], settled["pagamento"])))
    daily = refined.balances_fact(daily, trusted.table("areas"), trusted.table("moedas"))
    daily, _ = refined.in_calendar(daily, "data", calendar)
    tables["fact_saldos_diarios"] = number_keys(daily, ["id_area_natural", "codigo_iso", "data"], "saldo_sk")
    return tables


def violations(tables: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """(table, rule, rows) of every broken rule: required columns without a
    value, repeated primary keys, and references to rows that aren't there."""
    found = []
    for name, df in tables.items():
        required = [f.name for f in _parse_datatype_string(LAYERS["refined"][name][1]).fields if not f.nullable]
        counts = df.select(F.inline(F.array(*[F.struct(F.lit(f"{c} ausente").alias("regra"), F.col(c).isNull().alias("falha")) for c in required])))
        found.append(counts.where("falha").groupBy("regra").count().select(F.lit(name).alias("tabela"), "regra", "count"))
        repeated = df.groupBy(PRIMARY_KEYS[name]).count().where("count > 1").agg(F.count("*").alias("count"))
        found.append(repeated.select(F.lit(name), F.lit(f"{PRIMARY_KEYS[name]} repetida"), "count"))
        for key in (c for c in required if c in OWNERS and OWNERS[c] != name):
            missing = df.join(tables[OWNERS[key]].select(key), key, "left_anti").agg(F.count("*").alias("count"))
            found.append(missing.select(F.lit(name), F.lit(f"{key} sem {OWNERS[key]}"), "count"))
    return [tuple(r) for r in reduce(DataFrame.union, found).where("count > 0").collect()]  # at most one row for each rule


def publish_refined_layer(spark: SparkSession, trusted: StoredLayer, calendar: DataFrame, path: str, batch: Batch) -> StoredLayer:
    """Publish the trusted layer's current load as the refined layer at
    ``path``. Publishing the same rows again moves no key and no time.
    Raises ``ValidationError`` and publishes nothing if a check fails."""
    layer = StoredLayer(spark, path)
    folder = layer.new_folder()
    for name, df in refined_tables(trusted, calendar, KeyRegistry(layer, folder)).items():
        columns = LAYERS["refined"][name][1]
        declared = [f.name for f in _parse_datatype_string(columns).fields if f.name in df.columns and f.name not in ("etl_batch_id", "criado_em", "atualizado_em")]
        write_layer(keep_audit(df.select(*declared), layer.table(name), PRIMARY_KEYS[name], columns, batch), f"{folder}/{name}")
    broken = violations({name: spark.read.parquet(f"{folder}/{name}") for name in PRIMARY_KEYS})
    if broken:
        raise ValidationError("not published: " + "; ".join(f"{t}: {rule} ({n})" for t, rule, n in sorted(broken)))
    layer.commit(folder, batch)
    return layer


def control_totals(layer: StoredLayer) -> DataFrame:
    """Rows and amounts of the published tables, facts by month and currency.
    Unknown members of departments and employees aren't counted."""
    out = []
    for name, sk in PRIMARY_KEYS.items():
        df = layer.table(name)
        if name in FACTS:
            month = F.concat_ws("-", F.substring(F.col("tempo_sk").cast("string"), 1, 4), F.substring(F.col("tempo_sk").cast("string"), 5, 2))
            df = df.join(layer.table("dim_moeda").select("moeda_sk", "codigo_iso"), "moeda_sk")
            df = df.groupBy(month.alias("ano_mes"), "codigo_iso").agg(F.count("*").alias("linhas"), F.sum(F.expr(FACTS[name][1])).cast("decimal(28,2)").alias("valor"))
        else:
            known = F.lit(True) if name == "dim_moeda" else F.col(sk) != UNKNOWN_KEY
            df = df.where(known).agg(F.count("*").alias("linhas")).selectExpr("string(null) as ano_mes", "string(null) as codigo_iso", "linhas", "cast(null as decimal(28,2)) as valor")
        out.append(df.select(F.lit(name).alias("tabela"), "ano_mes", "codigo_iso", "linhas", "valor"))
    return reduce(DataFrame.union, out)
