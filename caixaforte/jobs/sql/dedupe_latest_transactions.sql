-- Latest landed row per (source_system, trimmed id): by ingestion_ts, row_seq (NULL lowest), ingestion_id.
WITH t AS (SELECT *, NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS id_transacao_natural
           FROM raw_transacoes),
r AS (SELECT *, row_number() OVER (PARTITION BY source_system, id_transacao_natural
                                   ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC) AS rn
      FROM t WHERE id_transacao_natural IS NOT NULL)
SELECT source_system, id_transacao_natural, ingestion_id, ingestion_ts, status_pagamento, valor_liquido, data_transacao
FROM r WHERE rn = 1
