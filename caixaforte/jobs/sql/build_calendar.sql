-- Day calendar 2021-01-01..2026-12-31 with Portuguese names, ISO weeks and national holidays.
WITH d AS (SELECT CAST(generate_series AS DATE) AS data
           FROM generate_series(DATE '2021-01-01', DATE '2026-12-31', INTERVAL 1 DAY)),
h AS (SELECT DISTINCT data_feriado FROM feriados WHERE upper(trim(abrangencia)) = 'NACIONAL')
SELECT (year(data) * 10000 + month(data) * 100 + day(data))::BIGINT AS tempo_sk, data, year(data)::INT AS ano,
       CASE WHEN month(data) <= 6 THEN 1 ELSE 2 END AS semestre, quarter(data)::INT AS trimestre, month(data)::INT AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(data)] AS nome_mes,
       day(data)::INT AS dia, isodow(data)::INT AS dia_semana,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(data)] AS nome_dia_semana,
       weekofyear(data)::INT AS semana_ano, h.data_feriado IS NOT NULL AS eh_feriado
FROM d LEFT JOIN h ON h.data_feriado = d.data
