-- Salted SHA-256 tokens of the trimmed partner name and of the unmasked tax id.
WITH t AS (SELECT DISTINCT ON (ingestion_id) ingestion_id,
             regexp_replace(nome_fornecedor, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nome,
             regexp_replace(cnpj_cpf, '[.\-/\s\x{00A0}]', '', 'g') AS doc
           FROM raw_parceiros)
SELECT ingestion_id,
       CASE WHEN length(nome) > 0 THEN sha256('sal-exemplo' || nome) END AS token_nome,
       CASE WHEN regexp_full_match(doc, '[0-9]{11}|[0-9]{14}') THEN sha256('sal-exemplo' || doc) END AS token_documento
FROM t
