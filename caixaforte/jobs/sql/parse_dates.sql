-- ISO (time ignored) or day-first text dates; impossible or partial dates are NULL.
WITH t AS (SELECT DISTINCT ON (ingestion_id) ingestion_id,
             regexp_replace(data_transacao, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS dt,
             regexp_replace(data_competencia, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS dc
           FROM raw_transacoes)
SELECT ingestion_id,
  CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
         THEN TRY_STRPTIME(substr(dt, 1, 10), '%Y-%m-%d')::DATE
       WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_STRPTIME(dt, '%d/%m/%Y')::DATE END AS data_transacao,
  CASE WHEN regexp_full_match(dc, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
         THEN TRY_STRPTIME(substr(dc, 1, 10), '%Y-%m-%d')::DATE
       WHEN regexp_full_match(dc, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_STRPTIME(dc, '%d/%m/%Y')::DATE END AS data_competencia
FROM t
