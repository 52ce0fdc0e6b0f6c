-- Raw payments and receipts with the number of deduplicated parent transactions and the parent's type.
WITH t AS (SELECT *, NULLIF(regexp_replace(id_transacao_raw, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS k
           FROM raw_transacoes),
r AS (SELECT *, row_number() OVER (PARTITION BY source_system, k
                                   ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC) AS rn
      FROM t WHERE k IS NOT NULL),
p AS (SELECT k, COUNT(*) AS n_pais,
             MIN(CASE strip_accents(upper(trim(regexp_replace(tipo_transacao, '[\s\x{00A0}]+', ' ', 'g'))))
                   WHEN 'RECEITA' THEN 'RECEITA' WHEN 'DESPESA' THEN 'DESPESA' END) AS tipo
      FROM r WHERE rn = 1 GROUP BY k),
s AS (SELECT 'pagamento' AS kind, ingestion_id, CAST(id_transacao_raw AS VARCHAR) AS k
      FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_pagamentos)
      UNION ALL
      SELECT 'recebimento', ingestion_id, CAST(id_transacao_raw AS VARCHAR)
      FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_recebimentos))
SELECT s.kind, s.ingestion_id, s.k AS id_transacao_natural, COALESCE(p.n_pais, 0) AS n_pais,
       CASE WHEN p.n_pais = 1 THEN p.tipo END AS tipo_pai
FROM s LEFT JOIN p ON s.k = p.k
