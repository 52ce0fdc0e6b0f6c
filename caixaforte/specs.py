"""Table and rule specifications of the warehouse.

Names of tables and columns are Portuguese because they are the data
contract shared with the source systems and the reports; code is English.
"""

from __future__ import annotations

# Lineage block carried by every raw table, in landing order.
LINEAGE = ["ingestion_id", "ingestion_ts", "source_system", "source_entity", "row_seq", "raw_row_hash"]

# Order that decides which landed row of a key is the latest one.
LATEST_ORDER = ["ingestion_ts", "row_seq", "ingestion_id"]

# Raw tables as they land, with the natural id column of each.
RAW_TABLES = {
    "raw_transacoes": "id_transacao_raw",
    "raw_pagamentos": "id_pagamento_raw",
    "raw_recebimentos": "id_recebimento_raw",
    "raw_parceiros": "id_fornecedor_raw",
    "raw_funcionarios": "id_funcionario_raw",
    "raw_areas": "id_area_raw",
    "raw_categorias": "id_categoria_raw",
}

# Seed and enrichment feeds.
FEED_TABLES = ["perfil_credito", "moedas", "cotacoes_cambio", "feriados", "exportacoes_json"]

# Declared domains of coded columns, canonical spelling.
DOMAINS = {
    "tipo_transacao": ["RECEITA", "DESPESA"],
    "tipo_categoria": ["RECEITA", "DESPESA"],
    "status_pagamento": ["Pago", "Pendente", "Cancelado"],
    "tipo_fornecedor": ["CLIENTE", "FORNECEDOR"],
    "tipo_parceiro": ["CLIENTE", "FORNECEDOR"],
    "tipo_contrato": ["CLT", "PJ", "ESTÁGIO"],
    "status_contabil": ["Lançado", "Apurado", "Fechado"],
    "status_funcionario": ["ATIVO", "INATIVO"],
}

# Columns of raw transactions that the trusted layer requires.
REQUIRED_TRANSACTION_COLUMNS = [
    "id_transacao_raw", "data_transacao", "data_competencia", "id_area_raw", "id_fornecedor_raw",
    "id_categoria_raw", "tipo_transacao", "valor_bruto", "valor_liquido", "forma_pagamento",
    "status_pagamento",
]

# Coded raw columns checked exactly as the database CHECK constraints would.
RAW_DOMAIN_CHECKS = [
    ("raw_transacoes", "tipo_transacao", "tipo_transacao"),
    ("raw_transacoes", "status_pagamento", "status_pagamento"),
    ("raw_parceiros", "tipo_fornecedor", "tipo_fornecedor"),
    ("raw_funcionarios", "tipo_contrato", "tipo_contrato"),
    ("raw_categorias", "tipo_categoria", "tipo_categoria"),
]

# Raw references: (child table, child column, parent table, parent column).
RAW_REFERENCES = [
    ("raw_transacoes", "id_area_raw", "raw_areas", "id_area_raw"),
    ("raw_transacoes", "id_fornecedor_raw", "raw_parceiros", "id_fornecedor_raw"),
    ("raw_transacoes", "id_categoria_raw", "raw_categorias", "id_categoria_raw"),
    ("raw_pagamentos", "id_transacao_raw", "raw_transacoes", "id_transacao_raw"),
    ("raw_recebimentos", "id_transacao_raw", "raw_transacoes", "id_transacao_raw"),
]

# Unknown members seeded so that every required fact key resolves.
UNKNOWN_KEY = -1
UNKNOWN_CURRENCY = "XXX"
BASE_CURRENCY = "BRL"

# Calendar names: months January..December, weekdays Monday..Sunday.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
               "Setembro", "Outubro", "Novembro", "Dezembro"]
WEEKDAY_NAMES = ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira",
                 "Sábado", "Domingo"]

# Default average payment term in days when a partner has none.
DEFAULT_TERM_DAYS = 30

# Tolerance in currency units when comparing settled and due amounts.
CENT_TOLERANCE = "0.02"

# Age buckets of open items, by days past due.
AGING_BUCKETS = [(None, 0, "a_vencer"), (1, 30, "1_30"), (31, 60, "31_60"), (61, 90, "61_90"),
                 (91, None, "acima_90")]

# Declared layout of the three layers: table -> (comment, column DDL). The
# lineage, type-2 and audit blocks repeat across tables.
_LIN = ("ingestion_id STRING NOT NULL, ingestion_ts TIMESTAMP_NTZ NOT NULL, source_system STRING NOT NULL, "
        "source_entity STRING NOT NULL, row_seq BIGINT, raw_row_hash STRING")
_SCD = "vigencia_inicio DATE NOT NULL, vigencia_fim DATE, is_current BOOLEAN NOT NULL"
_AUD = ("etl_batch_id STRING, criado_em TIMESTAMP_NTZ NOT NULL, atualizado_em TIMESTAMP_NTZ NOT NULL, "
        "source_system STRING NOT NULL")

LAYERS = {
    "raw": {
        "transacoes_financeiras": ("Transações como recebidas do ERP",
                                   "id_transacao_raw STRING, data_transacao STRING, data_competencia STRING, "
                                   "id_area_raw STRING, id_fornecedor_raw STRING, tipo_transacao STRING, "
                                   "valor_bruto STRING, valor_liquido STRING, moeda STRING, descricao STRING, "
                                   "id_categoria_raw STRING, forma_pagamento STRING, status_pagamento STRING, " + _LIN),
        "areas": ("Áreas como recebidas", "id_area_raw INT, codigo_area STRING, nome_area STRING, "
                  "gestor_responsavel STRING, email_gestor STRING, " + _LIN),
        "fornecedores_clientes": ("Parceiros como recebidos", "id_fornecedor_raw INT, nome_fornecedor STRING, "
                                  "tipo_fornecedor STRING, cnpj_cpf STRING, contato STRING, endereco STRING, " + _LIN),
        "categorias_contabeis": ("Categorias como recebidas", "id_categoria_raw INT, nome_categoria STRING, "
                                 "tipo_categoria STRING, codigo_contabil STRING, " + _LIN),
        "pagamentos": ("Pagamentos como recebidos", "id_pagamento_raw INT, id_transacao_raw INT, "
                       "data_pagamento STRING, valor_pago STRING, metodo_pagamento STRING, comprovante STRING, " + _LIN),
        "recebimentos": ("Recebimentos como recebidos", "id_recebimento_raw INT, id_transacao_raw INT, "
                         "data_recebimento STRING, valor_recebido STRING, metodo_recebimento STRING, "
                         "comprovante STRING, " + _LIN),
        "funcionarios": ("Funcionários como recebidos", "id_funcionario_raw INT, nome STRING, cpf STRING, "
                         "cargo STRING, departamento STRING, data_admissao STRING, salario STRING, "
                         "tipo_contrato STRING, " + _LIN),
    },
    "trusted": {
        "areas": ("Histórico tipo 2 de áreas", "area_sk BIGINT NOT NULL, id_area_natural STRING NOT NULL, "
                  "codigo_area STRING NOT NULL, nome_area STRING NOT NULL, gestor_responsavel STRING, "
                  "email_gestor STRING, " + _SCD + ", " + _AUD),
        "fornecedores_clientes": ("Histórico tipo 2 de parceiros", "parceiro_sk BIGINT NOT NULL, "
                                  "id_parceiro_natural STRING NOT NULL, nome_fornecedor STRING NOT NULL, "
                                  "tipo_fornecedor STRING NOT NULL, documento STRING, contato_email STRING, "
                                  "contato_telefone STRING, endereco STRING, pais STRING, estado STRING, "
                                  "cidade STRING, setor_atuacao STRING, rating_credito STRING, prazo_medio INT, "
                                  + _SCD + ", " + _AUD),
        "categorias_contabeis": ("Histórico tipo 2 de categorias", "categoria_sk BIGINT NOT NULL, "
                                 "id_categoria_natural STRING NOT NULL, nome_categoria STRING NOT NULL, "
                                 "tipo_categoria STRING NOT NULL, codigo_contabil STRING NOT NULL, "
                                 + _SCD + ", " + _AUD),
        "funcionarios": ("Histórico tipo 2 de funcionários", "funcionario_sk BIGINT NOT NULL, "
                         "id_funcionario_natural STRING NOT NULL, nome STRING NOT NULL, cpf STRING NOT NULL, "
                         "cargo STRING NOT NULL, area_sk BIGINT NOT NULL, data_admissao DATE NOT NULL, "
                         "data_demissao DATE, status_funcionario STRING NOT NULL, tipo_contrato STRING NOT NULL, "
                         + _SCD + ", " + _AUD),
        "transacoes_financeiras": ("Transações tipadas e validadas", "transacao_sk BIGINT NOT NULL, "
                                   "id_transacao_natural STRING NOT NULL, area_sk BIGINT NOT NULL, "
                                   "parceiro_sk BIGINT NOT NULL, categoria_sk BIGINT NOT NULL, "
                                   "funcionario_sk BIGINT NOT NULL, moeda_sk BIGINT, data_transacao DATE NOT NULL, "
                                   "data_competencia DATE NOT NULL, valor_bruto DECIMAL(18,2) NOT NULL, "
                                   "valor_liquido DECIMAL(18,2) NOT NULL, taxa_cambio DECIMAL(18,6), "
                                   "tipo_transacao STRING NOT NULL, forma_pagamento STRING NOT NULL, "
                                   "status_pagamento STRING NOT NULL, status_contabil STRING NOT NULL, "
                                   "numero_documento STRING, descricao_limpa STRING NOT NULL, " + _AUD),
        "pagamentos": ("Pagamentos tipados e ligados à transação", "pagamento_sk BIGINT NOT NULL, "
                       "id_pagamento_natural STRING NOT NULL, transacao_sk BIGINT NOT NULL, "
                       "data_pagamento DATE NOT NULL, valor_pago DECIMAL(18,2) NOT NULL, "
                       "metodo_pagamento STRING NOT NULL, moeda_sk BIGINT, comprovante STRING, " + _AUD),
        "recebimentos": ("Recebimentos tipados e ligados à transação", "recebimento_sk BIGINT NOT NULL, "
                         "id_recebimento_natural STRING NOT NULL, transacao_sk BIGINT NOT NULL, "
                         "data_recebimento DATE NOT NULL, valor_recebido DECIMAL(18,2) NOT NULL, "
                         "metodo_recebimento STRING NOT NULL, moeda_sk BIGINT, comprovante STRING, " + _AUD),
        "moedas": ("Moedas (tipo 1)", "moeda_sk BIGINT NOT NULL, codigo_iso STRING NOT NULL, "
                   "nome_moeda STRING NOT NULL, simbolo STRING, pais_referencia STRING, " + _SCD + ", " + _AUD),
    },
    "refined": {
        "dim_tempo": ("Calendário diário", "tempo_sk BIGINT NOT NULL, data DATE NOT NULL, ano INT NOT NULL, "
                      "semestre INT NOT NULL, trimestre INT NOT NULL, mes INT NOT NULL, nome_mes STRING NOT NULL, "
                      "dia INT NOT NULL, dia_semana INT NOT NULL, nome_dia_semana STRING NOT NULL, "
                      "semana_ano INT NOT NULL, eh_feriado BOOLEAN NOT NULL, " + _AUD),
        "dim_moeda": ("Dimensão moeda", "moeda_sk BIGINT NOT NULL, codigo_iso STRING NOT NULL, "
                      "nome_moeda STRING NOT NULL, simbolo STRING, pais_referencia STRING, " + _SCD + ", " + _AUD),
        "dim_area": ("Dimensão área", "area_sk BIGINT NOT NULL, id_area_natural STRING NOT NULL, "
                     "codigo_area STRING NOT NULL, nome_area STRING NOT NULL, gestor_responsavel STRING, "
                     "email_gestor STRING, " + _SCD + ", " + _AUD),
        "dim_fornecedor_cliente": ("Dimensão parceiro", "parceiro_sk BIGINT NOT NULL, "
                                   "id_parceiro_natural STRING NOT NULL, nome_parceiro STRING NOT NULL, "
                                   "tipo_parceiro STRING NOT NULL, documento STRING, contato_email STRING, "
                                   "contato_telefone STRING, endereco STRING, pais STRING, estado STRING, "
                                   "cidade STRING, setor_atuacao STRING, rating_credito STRING, prazo_medio INT, "
                                   + _SCD + ", " + _AUD),
        "dim_categoria_contabil": ("Dimensão categoria", "categoria_sk BIGINT NOT NULL, "
                                   "id_categoria_natural STRING NOT NULL, nome_categoria STRING NOT NULL, "
                                   "tipo_categoria STRING NOT NULL, codigo_contabil STRING NOT NULL, "
                                   + _SCD + ", " + _AUD),
        "dim_funcionario": ("Dimensão funcionário", "funcionario_sk BIGINT NOT NULL, "
                            "id_funcionario_natural STRING NOT NULL, nome STRING NOT NULL, cpf STRING NOT NULL, "
                            "cargo STRING NOT NULL, area_sk BIGINT NOT NULL, data_admissao DATE NOT NULL, "
                            "data_demissao DATE, status_funcionario STRING NOT NULL, tipo_contrato STRING NOT NULL, "
                            + _SCD + ", " + _AUD),
        "fact_transacoes_financeiras": ("Fato de transações", "transacao_sk BIGINT NOT NULL, "
                                        "tempo_sk BIGINT NOT NULL, area_sk BIGINT NOT NULL, "
                                        "parceiro_sk BIGINT NOT NULL, categoria_sk BIGINT NOT NULL, "
                                        "funcionario_sk BIGINT NOT NULL, moeda_sk BIGINT NOT NULL, "
                                        "valor_bruto DECIMAL(18,2) NOT NULL, valor_liquido DECIMAL(18,2) NOT NULL, "
                                        "taxa_cambio DECIMAL(18,6), tipo_transacao STRING NOT NULL, "
                                        "forma_pagamento STRING NOT NULL, status_pagamento STRING NOT NULL, "
                                        "numero_documento STRING, " + _AUD),
        "fact_pagamentos": ("Fato de pagamentos", "pagamento_sk BIGINT NOT NULL, tempo_sk BIGINT NOT NULL, "
                            "transacao_sk BIGINT NOT NULL, parceiro_sk BIGINT NOT NULL, "
                            "funcionario_sk BIGINT NOT NULL, moeda_sk BIGINT NOT NULL, "
                            "valor_pago DECIMAL(18,2) NOT NULL, metodo_pagamento STRING NOT NULL, "
                            "comprovante STRING, " + _AUD),
        "fact_recebimentos": ("Fato de recebimentos", "recebimento_sk BIGINT NOT NULL, tempo_sk BIGINT NOT NULL, "
                              "transacao_sk BIGINT NOT NULL, parceiro_sk BIGINT NOT NULL, "
                              "funcionario_sk BIGINT NOT NULL, moeda_sk BIGINT NOT NULL, "
                              "valor_recebido DECIMAL(18,2) NOT NULL, metodo_recebimento STRING NOT NULL, "
                              "comprovante STRING, " + _AUD),
        "fact_saldos_diarios": ("Fato de saldos diários de caixa", "saldo_sk BIGINT NOT NULL, "
                                "tempo_sk BIGINT NOT NULL, area_sk BIGINT NOT NULL, moeda_sk BIGINT NOT NULL, "
                                "saldo_inicial DECIMAL(18,2) NOT NULL, saldo_final DECIMAL(18,2) NOT NULL, "
                                "entradas DECIMAL(18,2) NOT NULL, saidas DECIMAL(18,2) NOT NULL, " + _AUD),
    },
}

LAYER_COMMENTS = {
    "raw": "Dados como recebidos das fontes, com linhagem",
    "trusted": "Dados limpos, validados e versionados",
    "refined": "Esquema estrela para relatórios e modelos",
}
