-- Keys of the batch landed from 2025-07-01 repeated in it or present in earlier rows.
WITH t AS (SELECT source_system, NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS k,
                  ingestion_id, ingestion_ts FROM raw_transacoes),
b AS (SELECT source_system, k, COUNT(DISTINCT ingestion_id) AS n_lote FROM t
      WHERE k IS NOT NULL AND ingestion_ts >= TIMESTAMP '2025-07-01' GROUP BY ALL),
s AS (SELECT source_system, k, COUNT(DISTINCT ingestion_id) AS n_armazenado FROM t
      WHERE k IS NOT NULL AND ingestion_ts < TIMESTAMP '2025-07-01' GROUP BY ALL)
SELECT b.source_system, b.k AS id_transacao_natural, b.n_lote, COALESCE(s.n_armazenado, 0) AS n_armazenado
FROM b LEFT JOIN s USING (source_system, k)
WHERE b.n_lote > 1 OR COALESCE(s.n_armazenado, 0) > 0
