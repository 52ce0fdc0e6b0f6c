-- The four ids of raw transactions as trimmed text, empty as NULL.
SELECT DISTINCT ON (ingestion_id) ingestion_id,
  NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS id_transacao_natural,
  NULLIF(regexp_replace(id_area_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS id_area_natural,
  NULLIF(regexp_replace(id_fornecedor_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS id_parceiro_natural,
  NULLIF(regexp_replace(id_categoria_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS id_categoria_natural
FROM raw_transacoes
