-- uses: integrity_checks
SELECT table_name, key_value, CAST(rows AS BIGINT) AS rows FROM pk_violations
