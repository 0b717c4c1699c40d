, checked AS (
    SELECT *,
           try_strptime(printf('%04d-%02d-%02d', CASE WHEN file_name LIKE '%2020%' THEN 2020 ELSE 2019 END, MONTH, DAY_OF_MONTH), '%Y-%m-%d') AS day,
           TRY_CAST(regexp_extract(file_name, 'ONTIME_REPORTING_(?:\d{4}_)?(\d{1,2})', 1) AS INTEGER) AS name_month
    FROM ontime_reports
)
SELECT file_name, line_no, 'unknown_carrier' AS reason FROM checked o
WHERE NOT EXISTS (SELECT 1 FROM carrier_codes c WHERE c.UNIQUE_CARRIER = o.OP_UNIQUE_CARRIER)
UNION ALL
SELECT file_name, line_no, 'unknown_airport' FROM checked o
WHERE (ORIGIN_AIRPORT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport_list a WHERE a.ORIGIN_AIRPORT_ID = o.ORIGIN_AIRPORT_ID))
   OR (DEST_AIRPORT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport_list a WHERE a.ORIGIN_AIRPORT_ID = o.DEST_AIRPORT_ID))
UNION ALL
SELECT file_name, line_no, 'repeated_line' FROM (
    SELECT file_name, line_no, row_number() OVER (
        PARTITION BY MONTH, DAY_OF_MONTH, DAY_OF_WEEK, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, OP_UNIQUE_CARRIER, TAIL_NUM,
                     OP_CARRIER_FL_NUM, CRS_DEP_TIME, DEP_TIME, CRS_ARR_TIME, ARR_TIME, CANCELLED, DISTANCE,
                     CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY
        ORDER BY file_name, line_no) AS copy_no
    FROM ontime_reports
) WHERE copy_no > 1
UNION ALL
SELECT file_name, line_no, 'month_mismatch' FROM checked WHERE MONTH IS DISTINCT FROM name_month
UNION ALL
SELECT file_name, line_no, 'bad_clock' FROM checked
WHERE (CRS_DEP_TIME IS NOT NULL AND (CRS_DEP_TIME < 1 OR CRS_DEP_TIME > 2400 OR CRS_DEP_TIME - floor(CRS_DEP_TIME / 100) * 100 > 59))
   OR (DEP_TIME IS NOT NULL AND (DEP_TIME < 1 OR DEP_TIME > 2400 OR DEP_TIME - floor(DEP_TIME / 100) * 100 > 59))
   OR (CRS_ARR_TIME IS NOT NULL AND (CRS_ARR_TIME < 1 OR CRS_ARR_TIME > 2400 OR CRS_ARR_TIME - floor(CRS_ARR_TIME / 100) * 100 > 59))
   OR (ARR_TIME IS NOT NULL AND (ARR_TIME < 1 OR ARR_TIME > 2400 OR ARR_TIME - floor(ARR_TIME / 100) * 100 > 59))
UNION ALL
SELECT file_name, line_no, 'bad_date' FROM checked WHERE day IS NULL OR DAY_OF_WEEK IS DISTINCT FROM isodow(day)
