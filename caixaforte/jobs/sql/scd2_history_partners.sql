-- Partner versions from the raw log: last row of each landing day, a version on each change (NULL-safe).
WITH t AS (SELECT DISTINCT ON (ingestion_id) *, CAST(id_fornecedor_raw AS VARCHAR) AS id_parceiro_natural,
                  CAST(ingestion_ts AS DATE) AS dia
           FROM raw_parceiros WHERE id_fornecedor_raw IS NOT NULL),
d AS (SELECT *, row_number() OVER (PARTITION BY id_parceiro_natural, dia
                                   ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC) AS rn FROM t),
k AS (SELECT * FROM d WHERE rn = 1),
c AS (SELECT *, lag(row(nome_fornecedor, tipo_fornecedor, cnpj_cpf, contato, endereco)) OVER w AS prev,
             row_number() OVER w AS n
      FROM k WINDOW w AS (PARTITION BY id_parceiro_natural ORDER BY dia)),
v AS (SELECT * FROM c WHERE n = 1 OR prev IS DISTINCT FROM row(nome_fornecedor, tipo_fornecedor, cnpj_cpf, contato, endereco))
SELECT id_parceiro_natural, nome_fornecedor, tipo_fornecedor, cnpj_cpf, contato, endereco, dia AS vigencia_inicio,
       lead(dia) OVER (PARTITION BY id_parceiro_natural ORDER BY dia) AS vigencia_fim,
       lead(dia) OVER (PARTITION BY id_parceiro_natural ORDER BY dia) IS NULL AS is_current
FROM v
