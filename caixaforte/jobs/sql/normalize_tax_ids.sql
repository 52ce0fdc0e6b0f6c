-- Tax ids without mask; 11 digits CPF, 14 digits CNPJ, else NULL.
WITH d AS (
  SELECT 'parceiros' AS tabela, ingestion_id, regexp_replace(cnpj_cpf, '[.\-/\s\x{00A0}]', '', 'g') AS doc
  FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_parceiros)
  UNION ALL
  SELECT 'funcionarios', ingestion_id, regexp_replace(cpf, '[.\-/\s\x{00A0}]', '', 'g')
  FROM (SELECT DISTINCT ON (ingestion_id) * FROM raw_funcionarios))
SELECT tabela, ingestion_id,
       CASE WHEN regexp_full_match(doc, '[0-9]{11}|[0-9]{14}') THEN doc END AS documento,
       CASE WHEN regexp_full_match(doc, '[0-9]{11}') THEN 'CPF' WHEN regexp_full_match(doc, '[0-9]{14}') THEN 'CNPJ' END AS tipo_documento
FROM d
