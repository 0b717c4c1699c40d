-- uses: integrity_checks
SELECT child_table, child_column, value, CAST(rows AS BIGINT) AS rows FROM fk_violations
