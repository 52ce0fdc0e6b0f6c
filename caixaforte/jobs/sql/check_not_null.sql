-- Required raw transaction cells holding a true NULL.
WITH t AS (SELECT DISTINCT ON (ingestion_id) * FROM raw_transacoes)
SELECT ingestion_id, coluna FROM (
  UNPIVOT (SELECT ingestion_id,
                  (id_transacao_raw IS NULL) AS id_transacao_raw, (data_transacao IS NULL) AS data_transacao,
                  (data_competencia IS NULL) AS data_competencia, (id_area_raw IS NULL) AS id_area_raw,
                  (id_fornecedor_raw IS NULL) AS id_fornecedor_raw, (id_categoria_raw IS NULL) AS id_categoria_raw,
                  (tipo_transacao IS NULL) AS tipo_transacao, (valor_bruto IS NULL) AS valor_bruto,
                  (valor_liquido IS NULL) AS valor_liquido, (forma_pagamento IS NULL) AS forma_pagamento,
                  (status_pagamento IS NULL) AS status_pagamento FROM t)
  ON COLUMNS(* EXCLUDE (ingestion_id)) INTO NAME coluna VALUE nulo)
WHERE nulo
