-- Raw transaction rows of one landing window and source system.
SELECT * FROM raw_transacoes
WHERE ingestion_ts >= TIMESTAMP '2024-01-01 00:00:00' AND ingestion_ts < TIMESTAMP '2024-04-01 00:00:00'
  AND source_system = 'ERP_ORION'
