-- Row counts of the four ledger tables.
SELECT 'places' AS table_name, count(*) AS rows FROM places UNION ALL SELECT 'meters', count(*) FROM meters
UNION ALL SELECT 'readings', count(*) FROM readings UNION ALL SELECT 'ledger_period', count(*) FROM ledger_period
