, station_first AS (
    SELECT STATION, NAME AS cleaned_name FROM weather_lines
    QUALIFY row_number() OVER (PARTITION BY STATION ORDER BY file_name, line_no) = 1
),
station_link AS (
    SELECT s.STATION, s.cleaned_name,
           (SELECT min(a.AIRPORT_ID) FROM u_airport a WHERE a.AIRPORT_NAME = s.cleaned_name) AS AIRPORT_ID,
           (SELECT count(*) FROM station_weather w WHERE w.STATION = s.STATION) AS lines
    FROM station_first s
)
SELECT STATION, cleaned_name, CAST(AIRPORT_ID AS INTEGER) AS AIRPORT_ID, CAST(lines AS BIGINT) AS lines,
       CAST(CASE WHEN AIRPORT_ID IS NOT NULL THEN count(*) OVER (PARTITION BY AIRPORT_ID) END AS BIGINT) AS stations_at_airport
FROM station_link
