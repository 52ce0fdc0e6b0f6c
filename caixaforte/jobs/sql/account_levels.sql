-- Class, group and account of each category code, the type its class implies, and conflicts with the declared type.
WITH t AS (SELECT DISTINCT ON (ingestion_id) ingestion_id,
             regexp_replace(codigo_contabil, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS code,
             strip_accents(upper(trim(regexp_replace(tipo_categoria, '[\s\x{00A0}]+', ' ', 'g')))) AS tipo
           FROM raw_categorias),
l AS (SELECT ingestion_id, regexp_full_match(code, '[0-9]\.[0-9]\.[0-9]{2}') AS ok, code,
             CASE WHEN tipo IN ('RECEITA', 'DESPESA') THEN tipo END AS declarado FROM t)
SELECT ingestion_id,
       CASE WHEN ok THEN substr(code, 1, 1) END AS classe,
       CASE WHEN ok THEN substr(code, 1, 3) END AS grupo,
       CASE WHEN ok THEN code END AS conta,
       CASE WHEN ok AND substr(code, 1, 1) = '4' THEN 'RECEITA'
            WHEN ok AND substr(code, 1, 1) IN ('2', '5') THEN 'DESPESA' END AS tipo_implicito,
       COALESCE(CASE WHEN ok AND substr(code, 1, 1) = '4' THEN 'RECEITA'
                     WHEN ok AND substr(code, 1, 1) IN ('2', '5') THEN 'DESPESA' END <> declarado, false) AS conflito
FROM l
