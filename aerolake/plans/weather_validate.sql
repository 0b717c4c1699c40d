, wd AS (
    SELECT w.*, CAST(CASE WHEN w.file_name LIKE '%2020%' THEN try_strptime(w.DATE, '%m/%d/%Y') ELSE try_strptime(w.DATE, '%Y-%m-%d') END AS DATE) AS day,
           l.NAME AS cleaned
    FROM station_weather w JOIN weather_lines l ON l.file_name = w.file_name AND l.line_no = w.line_no
)
SELECT file_name, line_no, 'bad_date' AS reason FROM wd WHERE day IS NULL
UNION ALL
SELECT file_name, line_no, 'year_mismatch' FROM wd
WHERE day IS NOT NULL AND year(day) IS DISTINCT FROM TRY_CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER)
UNION ALL
SELECT file_name, line_no, 'null_name' FROM wd WHERE NAME IS NULL
UNION ALL
SELECT file_name, line_no, 'unlinked_station' FROM wd
WHERE NAME IS NOT NULL AND NOT EXISTS (SELECT 1 FROM u_airport a WHERE a.AIRPORT_NAME = wd.cleaned)
UNION ALL
SELECT file_name, line_no, 'repeated_line' FROM (
    SELECT file_name, line_no, row_number() OVER (
        PARTITION BY STATION, NAME, DATE, AWND, PGTM, PRCP, TSUN, SNOW, SNWD, TAVG, TMAX, TMIN,
                     WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08, WT09, WT10
        ORDER BY file_name, line_no) AS copy_no
    FROM station_weather
) WHERE copy_no > 1
UNION ALL
SELECT l.file_name, l.line_no, 'duplicate_station_day' FROM wd l
WHERE l.day IS NOT NULL AND EXISTS (
    SELECT 1 FROM wd e
    WHERE e.STATION = l.STATION AND e.day = l.day
      AND (e.file_name < l.file_name OR (e.file_name = l.file_name AND e.line_no < l.line_no))
      AND (e.NAME IS DISTINCT FROM l.NAME OR e.AWND IS DISTINCT FROM l.AWND OR e.PGTM IS DISTINCT FROM l.PGTM
           OR e.PRCP IS DISTINCT FROM l.PRCP OR e.TSUN IS DISTINCT FROM l.TSUN OR e.SNOW IS DISTINCT FROM l.SNOW
           OR e.SNWD IS DISTINCT FROM l.SNWD OR e.TAVG IS DISTINCT FROM l.TAVG OR e.TMAX IS DISTINCT FROM l.TMAX
           OR e.TMIN IS DISTINCT FROM l.TMIN OR e.WT01 IS DISTINCT FROM l.WT01 OR e.WT02 IS DISTINCT FROM l.WT02
           OR e.WT03 IS DISTINCT FROM l.WT03 OR e.WT04 IS DISTINCT FROM l.WT04 OR e.WT05 IS DISTINCT FROM l.WT05
           OR e.WT06 IS DISTINCT FROM l.WT06 OR e.WT07 IS DISTINCT FROM l.WT07 OR e.WT08 IS DISTINCT FROM l.WT08
           OR e.WT09 IS DISTINCT FROM l.WT09 OR e.WT10 IS DISTINCT FROM l.WT10))
