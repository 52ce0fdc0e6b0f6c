-- Coded values folded (trim, collapse, upper, no accents) and mapped to their canonical spelling.
WITH t AS (SELECT DISTINCT ON (ingestion_id) ingestion_id,
             strip_accents(upper(trim(regexp_replace(tipo_transacao, '[\s\x{00A0}]+', ' ', 'g')))) AS tt,
             strip_accents(upper(trim(regexp_replace(status_pagamento, '[\s\x{00A0}]+', ' ', 'g')))) AS sp
           FROM raw_transacoes)
SELECT ingestion_id,
       CASE tt WHEN 'RECEITA' THEN 'RECEITA' WHEN 'DESPESA' THEN 'DESPESA' END AS tipo_transacao,
       CASE sp WHEN 'PAGO' THEN 'Pago' WHEN 'PENDENTE' THEN 'Pendente' WHEN 'CANCELADO' THEN 'Cancelado' END AS status_pagamento
FROM t
