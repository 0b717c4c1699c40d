-- The normalized model written as plain SQL over the five raw feeds, for checking the
-- Spark jobs. Each query file appends its final SELECT to these common table expressions.
WITH
ontime AS (
    SELECT file_name, line_no,
           CASE WHEN file_name LIKE '%2020%' THEN 2020 ELSE 2019 END AS YEAR,
           MONTH, DAY_OF_MONTH, DAY_OF_WEEK, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, OP_UNIQUE_CARRIER, TAIL_NUM,
           OP_CARRIER_FL_NUM, CRS_DEP_TIME, DEP_TIME, CRS_ARR_TIME, ARR_TIME, CANCELLED, DISTANCE,
           CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY
    FROM ontime_reports
),
weather_raw AS (
    SELECT *, lower(split_part(NAME, ' AIRPORT', 1)) AS lname FROM station_weather
),
weather_lines AS (
    SELECT file_name, line_no, STATION,
           CASE WHEN lname IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lname) + 1),
               lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lname, i - 1, 1), '\p{L}')
                         THEN upper(substr(lname, i, 1)) ELSE substr(lname, i, 1) END), '') END AS NAME,
           CAST(coalesce(try_strptime(DATE, '%Y-%m-%d'), try_strptime(DATE, '%m/%d/%Y')) AS DATE) AS DATE,
           AWND, PGTM, PRCP, TSUN, SNOW, SNWD, TAVG, TMAX, TMIN,
           WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08, WT09, WT10
    FROM weather_raw
),
list_places AS (
    SELECT line_no, ORIGIN_AIRPORT_ID, DISPLAY_AIRPORT_NAME, ORIGIN_CITY_NAME,
           string_split(ORIGIN_CITY_NAME, ',')[1] AS CITY, string_split(ORIGIN_CITY_NAME, ',')[2] AS STATE,
           row_number() OVER (ORDER BY line_no) AS pos
    FROM airport_list
),
u_location AS (
    SELECT CAST(min(pos) AS BIGINT) AS LOCATION_ID, CITY, STATE FROM list_places GROUP BY CITY, STATE
),
coords_first AS (
    SELECT ORIGIN_AIRPORT_ID,
           (SELECT c.DISPLAY_AIRPORT_NAME FROM airport_coords c WHERE c.ORIGIN_AIRPORT_ID = k.ORIGIN_AIRPORT_ID AND c.DISPLAY_AIRPORT_NAME IS NOT NULL ORDER BY c.line_no LIMIT 1) AS DISPLAY_AIRPORT_NAME,
           (SELECT c.LATITUDE FROM airport_coords c WHERE c.ORIGIN_AIRPORT_ID = k.ORIGIN_AIRPORT_ID AND c.LATITUDE IS NOT NULL ORDER BY c.line_no LIMIT 1) AS LATITUDE,
           (SELECT c.LONGITUDE FROM airport_coords c WHERE c.ORIGIN_AIRPORT_ID = k.ORIGIN_AIRPORT_ID AND c.LONGITUDE IS NOT NULL ORDER BY c.line_no LIMIT 1) AS LONGITUDE
    FROM (SELECT DISTINCT ORIGIN_AIRPORT_ID FROM airport_coords) k
),
coords_collapsed AS (
    SELECT min(ORIGIN_AIRPORT_ID) AS ORIGIN_AIRPORT_ID, DISPLAY_AIRPORT_NAME, LATITUDE, LONGITUDE
    FROM coords_first GROUP BY DISPLAY_AIRPORT_NAME, LATITUDE, LONGITUDE
),
list_first AS (
    SELECT * FROM list_places
    QUALIFY row_number() OVER (PARTITION BY ORIGIN_AIRPORT_ID, DISPLAY_AIRPORT_NAME ORDER BY line_no) = 1
),
u_airport AS (
    SELECT c.ORIGIN_AIRPORT_ID AS AIRPORT_ID, c.DISPLAY_AIRPORT_NAME AS AIRPORT_NAME, c.LATITUDE, c.LONGITUDE,
           l.LOCATION_ID
    FROM coords_collapsed c
    JOIN list_first f ON f.ORIGIN_AIRPORT_ID = c.ORIGIN_AIRPORT_ID AND f.DISPLAY_AIRPORT_NAME = c.DISPLAY_AIRPORT_NAME
    LEFT JOIN u_location l ON l.CITY IS NOT DISTINCT FROM f.CITY AND l.STATE IS NOT DISTINCT FROM f.STATE
),
airline_first AS (
    SELECT AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, line_no AS first_line FROM carrier_codes
    QUALIFY row_number() OVER (PARTITION BY AIRLINE_ID ORDER BY line_no) = 1
),
u_airline AS (
    SELECT AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME FROM airline_first
),
code_owner AS (
    SELECT UNIQUE_CARRIER, AIRLINE_ID FROM airline_first
    QUALIFY row_number() OVER (PARTITION BY UNIQUE_CARRIER ORDER BY first_line) = 1
),
pair_first AS (
    SELECT OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, file_name, line_no FROM ontime
    QUALIFY row_number() OVER (PARTITION BY OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM ORDER BY file_name, line_no) = 1
),
u_aircraft_keys AS (
    SELECT CAST(row_number() OVER (ORDER BY p.file_name, p.line_no) AS BIGINT) AS AIRCRAFT_ID,
           p.OP_UNIQUE_CARRIER AS CODE, p.OP_CARRIER_FL_NUM AS FL_NUM,
           o.UNIQUE_CARRIER, o.AIRLINE_ID
    FROM pair_first p LEFT JOIN code_owner o ON o.UNIQUE_CARRIER = p.OP_UNIQUE_CARRIER
),
u_aircraft AS (
    SELECT AIRCRAFT_ID, CAST(NULL AS VARCHAR) AS TAIL_NUM, CAST(FL_NUM AS VARCHAR) AS OP_CARRIER_FL_NUM,
           UNIQUE_CARRIER, AIRLINE_ID
    FROM u_aircraft_keys
),
u_flight_raw AS (
    SELECT CAST(row_number() OVER (ORDER BY make_date(t.YEAR, t.MONTH, t.DAY_OF_MONTH), k.AIRCRAFT_ID,
                                   t.DEP_TIME ASC NULLS LAST, t.file_name, t.line_no) - 1 AS BIGINT) AS ID,
           t.*, make_date(t.YEAR, t.MONTH, t.DAY_OF_MONTH) AS DATE, k.AIRCRAFT_ID
    FROM ontime t
    JOIN u_aircraft_keys k ON k.CODE = t.OP_UNIQUE_CARRIER AND k.FL_NUM IS NOT DISTINCT FROM t.OP_CARRIER_FL_NUM
    WHERE k.UNIQUE_CARRIER IS NOT NULL
),
u_flight AS (
    SELECT ID,
           CAST(CASE WHEN CRS_DEP_TIME = 2400 THEN 0 WHEN CRS_DEP_TIME >= 100 THEN floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 END AS INTEGER) AS CRS_DEP_TIME,
           CAST(CASE WHEN DEP_TIME = 2400 THEN 0 WHEN DEP_TIME >= 100 THEN floor(DEP_TIME / 100) * 60 + DEP_TIME % 100 END AS INTEGER) AS DEP_TIME,
           CAST(CASE WHEN CRS_ARR_TIME = 2400 THEN 0 WHEN CRS_ARR_TIME >= 100 THEN floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 END AS INTEGER) AS CRS_ARR_TIME,
           CAST(CASE WHEN ARR_TIME = 2400 THEN 0 WHEN ARR_TIME >= 100 THEN floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 END AS INTEGER) AS ARR_TIME,
           CAST(round(CANCELLED) AS INTEGER) AS CANCELLED,
           CAST(round(DISTANCE) AS INTEGER) AS DISTANCE,
           CAST(round(CARRIER_DELAY) AS INTEGER) AS CARRIER_DELAY,
           CAST(round(WEATHER_DELAY) AS INTEGER) AS WEATHER_DELAY,
           CAST(round(NAS_DELAY) AS INTEGER) AS NAS_DELAY,
           CAST(round(SECURITY_DELAY) AS INTEGER) AS SECURITY_DELAY,
           DATE, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, AIRCRAFT_ID
    FROM u_flight_raw
),
airline AS (
    SELECT * FROM u_airline WHERE AIRLINE_ID IN (19790, 19805)
),
aircraft AS (
    SELECT * FROM u_aircraft WHERE AIRLINE_ID IN (19790, 19805)
),
flight AS (
    SELECT * FROM u_flight
    WHERE AIRCRAFT_ID IN (SELECT AIRCRAFT_ID FROM aircraft) AND DATE >= DATE '2019-01-01' AND DATE < DATE '2020-01-01'
),
airport AS (
    SELECT * FROM u_airport
    WHERE AIRPORT_ID IN (SELECT ORIGIN_AIRPORT_ID FROM flight UNION SELECT DEST_AIRPORT_ID FROM flight)
),
location AS (
    SELECT * FROM u_location WHERE LOCATION_ID IN (SELECT LOCATION_ID FROM airport)
),
weather AS (
    SELECT CAST(row_number() OVER (ORDER BY a.AIRPORT_ID, w.DATE, w.STATION, w.file_name, w.line_no) - 1 AS BIGINT) AS WEATHER_ID,
           w.STATION, w.DATE, w.AWND, w.PGTM, w.PRCP, CAST(w.TSUN AS VARCHAR) AS TSUN,
           CAST(round(w.SNOW) AS INTEGER) AS SNOW, CAST(round(w.SNWD) AS INTEGER) AS SNWD,
           CAST(round(w.TAVG) AS INTEGER) AS TAVG, CAST(round(w.TMAX) AS INTEGER) AS TMAX,
           CAST(round(w.TMIN) AS INTEGER) AS TMIN,
           CAST(round(w.WT01) AS INTEGER) AS WT01, CAST(round(w.WT02) AS INTEGER) AS WT02,
           CAST(round(w.WT03) AS INTEGER) AS WT03, CAST(round(w.WT04) AS INTEGER) AS WT04,
           CAST(round(w.WT05) AS INTEGER) AS WT05, CAST(round(w.WT06) AS INTEGER) AS WT06,
           CAST(round(w.WT07) AS INTEGER) AS WT07, CAST(round(w.WT08) AS INTEGER) AS WT08,
           CAST(round(w.WT09) AS INTEGER) AS WT09, CAST(round(w.WT10) AS INTEGER) AS WT10,
           a.AIRPORT_ID
    FROM weather_lines w JOIN airport a ON a.AIRPORT_NAME = w.NAME
)
