SELECT 'code' AS kind, UNIQUE_CARRIER AS value, CAST(count(DISTINCT AIRLINE_ID) AS BIGINT) AS variants,
       CAST(min(line_no) AS BIGINT) AS first_line
FROM carrier_codes GROUP BY UNIQUE_CARRIER HAVING count(DISTINCT AIRLINE_ID) >= 2
UNION ALL
SELECT 'airline', CAST(AIRLINE_ID AS VARCHAR), CAST(count(DISTINCT {'c': UNIQUE_CARRIER, 'n': UNIQUE_CARRIER_NAME}) AS BIGINT),
       CAST(min(line_no) AS BIGINT)
FROM carrier_codes GROUP BY AIRLINE_ID HAVING count(DISTINCT {'c': UNIQUE_CARRIER, 'n': UNIQUE_CARRIER_NAME}) >= 2
