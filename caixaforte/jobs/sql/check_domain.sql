-- Coded raw values outside their domain, compared exactly; NULL passes.
SELECT 'raw_transacoes' AS tabela, 'tipo_transacao' AS coluna, ingestion_id, tipo_transacao AS valor
FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_transacoes) WHERE tipo_transacao NOT IN ('RECEITA', 'DESPESA')
UNION ALL
SELECT 'raw_transacoes', 'status_pagamento', ingestion_id, status_pagamento
FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_transacoes) WHERE status_pagamento NOT IN ('Pago', 'Pendente', 'Cancelado')
UNION ALL
SELECT 'raw_parceiros', 'tipo_fornecedor', ingestion_id, tipo_fornecedor
FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_parceiros) WHERE tipo_fornecedor NOT IN ('CLIENTE', 'FORNECEDOR')
UNION ALL
SELECT 'raw_funcionarios', 'tipo_contrato', ingestion_id, tipo_contrato
FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_funcionarios) WHERE tipo_contrato NOT IN ('CLT', 'PJ', 'ESTÁGIO')
UNION ALL
SELECT 'raw_categorias', 'tipo_categoria', ingestion_id, tipo_categoria
FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_categorias) WHERE tipo_categoria NOT IN ('RECEITA', 'DESPESA')
