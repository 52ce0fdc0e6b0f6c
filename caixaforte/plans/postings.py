"""Who is responsible for a posting, and under which invoice it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.functions import blank_to_null, clean_description, natural_key
from caixaforte.operators.lookups import lookup_key_as_of
from caixaforte.specs import UNKNOWN_KEY


def dismissals(notices: DataFrame, employees: DataFrame) -> DataFrame:
    """(id_funcionario_natural, data_demissao) of every employee, by the notice
    recorded last. A notice without a date takes the dismissal back, and one
    dated before the current admission belongs to an earlier contract."""
    last = notices.groupBy(natural_key(F.col("id_funcionario_raw")).alias("id_funcionario_natural")).agg(
        F.max(F.struct("registrado_em", "data_demissao")).alias("aviso"))
    current = employees.where("is_current").select("id_funcionario_natural", "data_admissao")
    dated = F.when(F.col("aviso.data_demissao") >= F.col("data_admissao"), F.col("aviso.data_demissao"))
    return current.join(last, "id_funcionario_natural", "left").select("id_funcionario_natural", dated.alias("data_demissao"))


def complete_postings(tx: DataFrame, documents: DataFrame, notices: DataFrame, employees: DataFrame) -> DataFrame:
    """Trusted transactions with their invoice number and responsible employee:
    the version valid on the posting's date, and whether the employee still
    worked here on that day. Postings without a known employee point at the
    unknown member, which is inactive."""
    details = documents.groupBy(natural_key(F.col("id_transacao_raw")).alias("id_transacao_natural")).agg(
        F.max(F.struct("registrado_em", "id_funcionario_raw", "numero_documento")).alias("d"))
    details = details.select("id_transacao_natural", natural_key(F.col("d.id_funcionario_raw")).alias("_funcionario"),
                             blank_to_null(clean_description(F.col("d.numero_documento"))).alias("numero_documento"))
    rows = tx.drop("funcionario_sk", "numero_documento").join(details, "id_transacao_natural", "left")
    versions = employees.select("id_funcionario_natural", "funcionario_sk", "vigencia_inicio", "vigencia_fim", F.col("vigencia_inicio").alias("funcionario_vigencia_inicio"))
    rows = lookup_key_as_of(rows, "_funcionario", "data_transacao", versions, "id_funcionario_natural", ["funcionario_sk", "funcionario_vigencia_inicio"], small=True)
    rows = rows.withColumn("id_funcionario_natural", F.when(F.col("_found"), F.col("_funcionario"))).drop("_found", "_funcionario")
    rows = rows.join(dismissals(notices, employees), "id_funcionario_natural", "left")
    left = F.col("id_funcionario_natural").isNull() | F.coalesce(F.col("data_transacao") > F.col("data_demissao"), F.lit(False))
    return rows.withColumn("status_funcionario", F.when(left, "INATIVO").otherwise("ATIVO")) \
        .withColumn("funcionario_sk", F.coalesce("funcionario_sk", F.lit(UNKNOWN_KEY).cast("bigint")))
