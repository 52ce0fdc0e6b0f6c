-- Rows, distinct keys, exact duplicates, replays and landing span per raw table and source system.
SELECT 'raw_transacoes' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, data_transacao, data_competencia, id_area_raw, id_fornecedor_raw, tipo_transacao, valor_bruto, valor_liquido, moeda, descricao, id_categoria_raw, forma_pagamento, status_pagamento FROM (SELECT NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS chave, * FROM raw_transacoes) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS chave, * FROM raw_transacoes) x GROUP BY source_system
UNION ALL
SELECT 'raw_pagamentos' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, id_transacao_raw, data_pagamento, valor_pago, metodo_pagamento, comprovante FROM (SELECT CAST(id_pagamento_raw AS VARCHAR) AS chave, * FROM raw_pagamentos) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT CAST(id_pagamento_raw AS VARCHAR) AS chave, * FROM raw_pagamentos) x GROUP BY source_system
UNION ALL
SELECT 'raw_recebimentos' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, id_transacao_raw, data_recebimento, valor_recebido, metodo_recebimento, comprovante FROM (SELECT CAST(id_recebimento_raw AS VARCHAR) AS chave, * FROM raw_recebimentos) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT CAST(id_recebimento_raw AS VARCHAR) AS chave, * FROM raw_recebimentos) x GROUP BY source_system
UNION ALL
SELECT 'raw_parceiros' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, nome_fornecedor, tipo_fornecedor, cnpj_cpf, contato, endereco FROM (SELECT CAST(id_fornecedor_raw AS VARCHAR) AS chave, * FROM raw_parceiros) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT CAST(id_fornecedor_raw AS VARCHAR) AS chave, * FROM raw_parceiros) x GROUP BY source_system
UNION ALL
SELECT 'raw_funcionarios' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, nome, cpf, cargo, departamento, data_admissao, salario, tipo_contrato FROM (SELECT CAST(id_funcionario_raw AS VARCHAR) AS chave, * FROM raw_funcionarios) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT CAST(id_funcionario_raw AS VARCHAR) AS chave, * FROM raw_funcionarios) x GROUP BY source_system
UNION ALL
SELECT 'raw_areas' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, codigo_area, nome_area, gestor_responsavel, email_gestor FROM (SELECT CAST(id_area_raw AS VARCHAR) AS chave, * FROM raw_areas) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT CAST(id_area_raw AS VARCHAR) AS chave, * FROM raw_areas) x GROUP BY source_system
UNION ALL
SELECT 'raw_categorias' AS tabela, source_system, COUNT(*) AS linhas, COUNT(DISTINCT chave) AS chaves,
       COUNT(*) - COUNT(DISTINCT ingestion_id) AS duplicadas,
       COUNT(DISTINCT ingestion_id) - (SELECT COUNT(*) FROM (SELECT DISTINCT chave, nome_categoria, tipo_categoria, codigo_contabil FROM (SELECT CAST(id_categoria_raw AS VARCHAR) AS chave, * FROM raw_categorias) y
                                       WHERE y.source_system = x.source_system)) AS replays,
       COUNT(*) FILTER (WHERE chave IS NULL) AS chave_nula, MIN(ingestion_ts) AS primeiro, MAX(ingestion_ts) AS ultimo
FROM (SELECT CAST(id_categoria_raw AS VARCHAR) AS chave, * FROM raw_categorias) x GROUP BY source_system
