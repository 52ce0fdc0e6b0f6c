-- Raw references (trimmed text form) that match no row of the parent table; NULL passes.
WITH tx AS (SELECT DISTINCT ON (ingestion_id) * FROM raw_transacoes),
refs AS (
  SELECT 'raw_transacoes' AS tabela, 'id_area_raw' AS coluna, ingestion_id,
         NULLIF(regexp_replace(id_area_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS valor,
         (SELECT list(DISTINCT CAST(id_area_raw AS VARCHAR)) FROM raw_areas) AS pais FROM tx
  UNION ALL
  SELECT 'raw_transacoes', 'id_fornecedor_raw', ingestion_id,
         NULLIF(regexp_replace(id_fornecedor_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''),
         (SELECT list(DISTINCT CAST(id_fornecedor_raw AS VARCHAR)) FROM raw_parceiros) FROM tx
  UNION ALL
  SELECT 'raw_transacoes', 'id_categoria_raw', ingestion_id,
         NULLIF(regexp_replace(id_categoria_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''),
         (SELECT list(DISTINCT CAST(id_categoria_raw AS VARCHAR)) FROM raw_categorias) FROM tx
  UNION ALL
  SELECT 'raw_pagamentos', 'id_transacao_raw', ingestion_id, CAST(id_transacao_raw AS VARCHAR),
         (SELECT list(DISTINCT NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''))
          FROM raw_transacoes)
  FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_pagamentos)
  UNION ALL
  SELECT 'raw_recebimentos', 'id_transacao_raw', ingestion_id, CAST(id_transacao_raw AS VARCHAR),
         (SELECT list(DISTINCT NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''))
          FROM raw_transacoes)
  FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_recebimentos))
SELECT tabela, coluna, ingestion_id, valor FROM refs
WHERE valor IS NOT NULL AND NOT list_contains(pais, valor)
