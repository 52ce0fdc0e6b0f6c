-- First e-mail-shaped substring (lower-cased) and the 10- or 11-digit phone left after removing it.
WITH t AS (SELECT DISTINCT ON (ingestion_id) ingestion_id, contato,
             regexp_extract(contato, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+', 0) AS e
           FROM raw_parceiros),
d AS (SELECT ingestion_id, e,
             regexp_replace(CASE WHEN length(e) > 0 THEN replace(contato, e, '') ELSE contato END, '[^0-9]', '', 'g') AS dg
      FROM t)
SELECT ingestion_id, CASE WHEN length(e) > 0 THEN lower(e) END AS contato_email,
       CASE WHEN length(dg) IN (10, 11) THEN dg END AS contato_telefone
FROM d
