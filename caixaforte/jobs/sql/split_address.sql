-- 'street - city/UF - country' split into city, state and country; anything else gives NULLs.
WITH t AS (SELECT DISTINCT ON (ingestion_id) ingestion_id,
             string_split(regexp_replace(endereco, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ' - ') AS parts
           FROM raw_parceiros),
u AS (SELECT ingestion_id, parts, len(parts) AS n,
             regexp_replace(parts[len(parts) - 1], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS cu FROM t),
v AS (SELECT *, n >= 3 AND regexp_full_match(cu, '(.*\S)\s*/\s*([A-Za-z]{2})') AS ok FROM u)
SELECT ingestion_id,
       CASE WHEN ok THEN regexp_replace(regexp_extract(cu, '^(.*\S)\s*/\s*([A-Za-z]{2})$', 1), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') END AS cidade,
       CASE WHEN ok THEN upper(regexp_extract(cu, '^(.*\S)\s*/\s*([A-Za-z]{2})$', 2)) END AS estado,
       CASE WHEN ok THEN regexp_replace(parts[n], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') END AS pais
FROM v
