-- uses: integrity_checks
SELECT p.table_name, 'primary_key' AS rule,
       CASE p.table_name WHEN 'airport' THEN 'AIRPORT_ID,LOCATION_ID' WHEN 'weather' THEN 'WEATHER_ID,AIRPORT_ID'
            WHEN 'airline' THEN 'AIRLINE_ID' WHEN 'aircraft' THEN 'AIRCRAFT_ID' WHEN 'location' THEN 'LOCATION_ID' ELSE 'ID' END AS column_names,
       CAST(sum(p.rows) AS BIGINT) AS violations
FROM pk_violations p GROUP BY p.table_name
UNION ALL
SELECT child_table, 'foreign_key', child_column, CAST(sum(rows) AS BIGINT) FROM fk_violations GROUP BY child_table, child_column
UNION ALL
SELECT table_name, 'not_null', column_name, null_rows FROM nn_violations
UNION ALL
SELECT table_name, 'domain', column_name, bad_rows FROM domain_violations
