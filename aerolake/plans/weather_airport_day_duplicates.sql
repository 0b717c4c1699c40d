SELECT AIRPORT_ID, DATE, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT STATION) AS BIGINT) AS stations
FROM weather GROUP BY AIRPORT_ID, DATE HAVING count(*) > 1
