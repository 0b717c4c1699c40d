SELECT 'location' AS table_name, CAST(count(*) AS BIGINT) AS lines FROM location
UNION ALL SELECT 'airport', count(*) FROM airport
UNION ALL SELECT 'airline', count(*) FROM airline
UNION ALL SELECT 'aircraft', count(*) FROM aircraft
UNION ALL SELECT 'flight', count(*) FROM flight
UNION ALL SELECT 'weather', count(*) FROM weather
