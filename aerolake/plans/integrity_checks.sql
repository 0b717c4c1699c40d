, pk_violations AS (
    SELECT 'airline' AS table_name, CAST(AIRLINE_ID AS VARCHAR) AS key_value, count(*) AS rows FROM airline GROUP BY AIRLINE_ID HAVING count(*) > 1
    UNION ALL SELECT 'aircraft', CAST(AIRCRAFT_ID AS VARCHAR), count(*) FROM aircraft GROUP BY AIRCRAFT_ID HAVING count(*) > 1
    UNION ALL SELECT 'location', CAST(LOCATION_ID AS VARCHAR), count(*) FROM location GROUP BY LOCATION_ID HAVING count(*) > 1
    UNION ALL SELECT 'airport', coalesce(CAST(AIRPORT_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(LOCATION_ID AS VARCHAR), 'null'), count(*)
              FROM airport GROUP BY AIRPORT_ID, LOCATION_ID HAVING count(*) > 1
    UNION ALL SELECT 'flight', CAST(ID AS VARCHAR), count(*) FROM flight GROUP BY ID HAVING count(*) > 1
    UNION ALL SELECT 'weather', coalesce(CAST(WEATHER_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(AIRPORT_ID AS VARCHAR), 'null'), count(*)
              FROM weather GROUP BY WEATHER_ID, AIRPORT_ID HAVING count(*) > 1
),
fk_violations AS (
    SELECT 'aircraft' AS child_table, 'AIRLINE_ID' AS child_column, CAST(c.AIRLINE_ID AS BIGINT) AS value, count(*) AS rows
    FROM aircraft c WHERE c.AIRLINE_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airline p WHERE p.AIRLINE_ID = c.AIRLINE_ID) GROUP BY c.AIRLINE_ID
    UNION ALL SELECT 'airport', 'LOCATION_ID', CAST(c.LOCATION_ID AS BIGINT), count(*)
    FROM airport c WHERE c.LOCATION_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location p WHERE p.LOCATION_ID = c.LOCATION_ID) GROUP BY c.LOCATION_ID
    UNION ALL SELECT 'flight', 'ORIGIN_AIRPORT_ID', CAST(c.ORIGIN_AIRPORT_ID AS BIGINT), count(*)
    FROM flight c WHERE c.ORIGIN_AIRPORT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport p WHERE p.AIRPORT_ID = c.ORIGIN_AIRPORT_ID) GROUP BY c.ORIGIN_AIRPORT_ID
    UNION ALL SELECT 'flight', 'DEST_AIRPORT_ID', CAST(c.DEST_AIRPORT_ID AS BIGINT), count(*)
    FROM flight c WHERE c.DEST_AIRPORT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport p WHERE p.AIRPORT_ID = c.DEST_AIRPORT_ID) GROUP BY c.DEST_AIRPORT_ID
    UNION ALL SELECT 'flight', 'AIRCRAFT_ID', CAST(c.AIRCRAFT_ID AS BIGINT), count(*)
    FROM flight c WHERE c.AIRCRAFT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aircraft p WHERE p.AIRCRAFT_ID = c.AIRCRAFT_ID) GROUP BY c.AIRCRAFT_ID
    UNION ALL SELECT 'weather', 'AIRPORT_ID', CAST(c.AIRPORT_ID AS BIGINT), count(*)
    FROM weather c WHERE c.AIRPORT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport p WHERE p.AIRPORT_ID = c.AIRPORT_ID) GROUP BY c.AIRPORT_ID
),
nn_counts AS (
    SELECT 'airline' AS table_name, column_name, null_rows FROM (
        SELECT count(*) FILTER (WHERE AIRLINE_ID IS NULL) AS AIRLINE_ID, count(*) FILTER (WHERE UNIQUE_CARRIER IS NULL) AS UNIQUE_CARRIER,
               count(*) FILTER (WHERE UNIQUE_CARRIER_NAME IS NULL) AS UNIQUE_CARRIER_NAME FROM airline
    ) UNPIVOT (null_rows FOR column_name IN (AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME))
    UNION ALL SELECT 'aircraft', column_name, null_rows FROM (
        SELECT count(*) FILTER (WHERE AIRCRAFT_ID IS NULL) AS AIRCRAFT_ID, count(*) FILTER (WHERE OP_CARRIER_FL_NUM IS NULL) AS OP_CARRIER_FL_NUM,
               count(*) FILTER (WHERE UNIQUE_CARRIER IS NULL) AS UNIQUE_CARRIER, count(*) FILTER (WHERE AIRLINE_ID IS NULL) AS AIRLINE_ID FROM aircraft
    ) UNPIVOT (null_rows FOR column_name IN (AIRCRAFT_ID, OP_CARRIER_FL_NUM, UNIQUE_CARRIER, AIRLINE_ID))
    UNION ALL SELECT 'location', column_name, null_rows FROM (
        SELECT count(*) FILTER (WHERE LOCATION_ID IS NULL) AS LOCATION_ID, count(*) FILTER (WHERE CITY IS NULL) AS CITY,
               count(*) FILTER (WHERE STATE IS NULL) AS STATE FROM location
    ) UNPIVOT (null_rows FOR column_name IN (LOCATION_ID, CITY, STATE))
    UNION ALL SELECT 'airport', column_name, null_rows FROM (
        SELECT count(*) FILTER (WHERE AIRPORT_ID IS NULL) AS AIRPORT_ID, count(*) FILTER (WHERE AIRPORT_NAME IS NULL) AS AIRPORT_NAME,
               count(*) FILTER (WHERE LATITUDE IS NULL) AS LATITUDE, count(*) FILTER (WHERE LONGITUDE IS NULL) AS LONGITUDE,
               count(*) FILTER (WHERE LOCATION_ID IS NULL) AS LOCATION_ID FROM airport
    ) UNPIVOT (null_rows FOR column_name IN (AIRPORT_ID, AIRPORT_NAME, LATITUDE, LONGITUDE, LOCATION_ID))
    UNION ALL SELECT 'flight', column_name, null_rows FROM (
        SELECT count(*) FILTER (WHERE ID IS NULL) AS ID, count(*) FILTER (WHERE DATE IS NULL) AS DATE,
               count(*) FILTER (WHERE ORIGIN_AIRPORT_ID IS NULL) AS ORIGIN_AIRPORT_ID, count(*) FILTER (WHERE DEST_AIRPORT_ID IS NULL) AS DEST_AIRPORT_ID,
               count(*) FILTER (WHERE AIRCRAFT_ID IS NULL) AS AIRCRAFT_ID FROM flight
    ) UNPIVOT (null_rows FOR column_name IN (ID, DATE, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, AIRCRAFT_ID))
    UNION ALL SELECT 'weather', column_name, null_rows FROM (
        SELECT count(*) FILTER (WHERE WEATHER_ID IS NULL) AS WEATHER_ID, count(*) FILTER (WHERE STATION IS NULL) AS STATION,
               count(*) FILTER (WHERE DATE IS NULL) AS DATE, count(*) FILTER (WHERE AIRPORT_ID IS NULL) AS AIRPORT_ID FROM weather
    ) UNPIVOT (null_rows FOR column_name IN (WEATHER_ID, STATION, DATE, AIRPORT_ID))
),
nn_violations AS (
    SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM nn_counts WHERE null_rows > 0
),
domain_counts AS (
    SELECT 'airline' AS table_name, column_name, bad_rows FROM (
        SELECT count(*) FILTER (WHERE AIRLINE_ID NOT BETWEEN -32768 AND 32767) AS AIRLINE_ID,
               count(*) FILTER (WHERE length(UNIQUE_CARRIER) > 50) AS UNIQUE_CARRIER,
               count(*) FILTER (WHERE length(UNIQUE_CARRIER_NAME) > 50) AS UNIQUE_CARRIER_NAME FROM airline
    ) UNPIVOT (bad_rows FOR column_name IN (AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME))
    UNION ALL SELECT 'aircraft', column_name, bad_rows FROM (
        SELECT count(*) FILTER (WHERE length(TAIL_NUM) > 50) AS TAIL_NUM, count(*) FILTER (WHERE length(OP_CARRIER_FL_NUM) > 50) AS OP_CARRIER_FL_NUM,
               count(*) FILTER (WHERE length(UNIQUE_CARRIER) > 50) AS UNIQUE_CARRIER,
               count(*) FILTER (WHERE AIRLINE_ID NOT BETWEEN -32768 AND 32767) AS AIRLINE_ID FROM aircraft
    ) UNPIVOT (bad_rows FOR column_name IN (TAIL_NUM, OP_CARRIER_FL_NUM, UNIQUE_CARRIER, AIRLINE_ID))
    UNION ALL SELECT 'location', column_name, bad_rows FROM (
        SELECT count(*) FILTER (WHERE length(CITY) > 30) AS CITY, count(*) FILTER (WHERE length(STATE) > 30) AS STATE FROM location
    ) UNPIVOT (bad_rows FOR column_name IN (CITY, STATE))
    UNION ALL SELECT 'airport', column_name, bad_rows FROM (
        SELECT count(*) FILTER (WHERE AIRPORT_ID NOT BETWEEN -32768 AND 32767) AS AIRPORT_ID,
               count(*) FILTER (WHERE length(AIRPORT_NAME) > 255) AS AIRPORT_NAME FROM airport
    ) UNPIVOT (bad_rows FOR column_name IN (AIRPORT_ID, AIRPORT_NAME))
    UNION ALL SELECT 'flight', column_name, bad_rows FROM (
        SELECT count(*) FILTER (WHERE CRS_DEP_TIME NOT BETWEEN 0 AND 1439) AS CRS_DEP_TIME,
               count(*) FILTER (WHERE DEP_TIME NOT BETWEEN 0 AND 1439) AS DEP_TIME,
               count(*) FILTER (WHERE CRS_ARR_TIME NOT BETWEEN 0 AND 1439) AS CRS_ARR_TIME,
               count(*) FILTER (WHERE ARR_TIME NOT BETWEEN 0 AND 1439) AS ARR_TIME,
               count(*) FILTER (WHERE CANCELLED NOT BETWEEN -32768 AND 32767) AS CANCELLED,
               count(*) FILTER (WHERE DISTANCE NOT BETWEEN -32768 AND 32767) AS DISTANCE,
               count(*) FILTER (WHERE CARRIER_DELAY NOT BETWEEN -32768 AND 32767) AS CARRIER_DELAY,
               count(*) FILTER (WHERE WEATHER_DELAY NOT BETWEEN -32768 AND 32767) AS WEATHER_DELAY,
               count(*) FILTER (WHERE NAS_DELAY NOT BETWEEN -32768 AND 32767) AS NAS_DELAY,
               count(*) FILTER (WHERE SECURITY_DELAY NOT BETWEEN -32768 AND 32767) AS SECURITY_DELAY,
               count(*) FILTER (WHERE ORIGIN_AIRPORT_ID NOT BETWEEN -32768 AND 32767) AS ORIGIN_AIRPORT_ID,
               count(*) FILTER (WHERE DEST_AIRPORT_ID NOT BETWEEN -32768 AND 32767) AS DEST_AIRPORT_ID FROM flight
    ) UNPIVOT (bad_rows FOR column_name IN (CRS_DEP_TIME, DEP_TIME, CRS_ARR_TIME, ARR_TIME, CANCELLED, DISTANCE, CARRIER_DELAY,
                                             WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID))
    UNION ALL SELECT 'weather', column_name, bad_rows FROM (
        SELECT count(*) FILTER (WHERE length(STATION) > 30) AS STATION, count(*) FILTER (WHERE length(TSUN) > 30) AS TSUN,
               count(*) FILTER (WHERE SNOW NOT BETWEEN -32768 AND 32767) AS SNOW, count(*) FILTER (WHERE SNWD NOT BETWEEN -32768 AND 32767) AS SNWD,
               count(*) FILTER (WHERE TAVG NOT BETWEEN -32768 AND 32767) AS TAVG, count(*) FILTER (WHERE TMAX NOT BETWEEN -32768 AND 32767) AS TMAX,
               count(*) FILTER (WHERE TMIN NOT BETWEEN -32768 AND 32767) AS TMIN,
               count(*) FILTER (WHERE WT01 NOT BETWEEN -128 AND 127) AS WT01, count(*) FILTER (WHERE WT02 NOT BETWEEN -128 AND 127) AS WT02,
               count(*) FILTER (WHERE WT03 NOT BETWEEN -128 AND 127) AS WT03, count(*) FILTER (WHERE WT04 NOT BETWEEN -128 AND 127) AS WT04,
               count(*) FILTER (WHERE WT05 NOT BETWEEN -128 AND 127) AS WT05, count(*) FILTER (WHERE WT06 NOT BETWEEN -128 AND 127) AS WT06,
               count(*) FILTER (WHERE WT07 NOT BETWEEN -128 AND 127) AS WT07, count(*) FILTER (WHERE WT08 NOT BETWEEN -128 AND 127) AS WT08,
               count(*) FILTER (WHERE WT09 NOT BETWEEN -128 AND 127) AS WT09, count(*) FILTER (WHERE WT10 NOT BETWEEN -128 AND 127) AS WT10,
               count(*) FILTER (WHERE AIRPORT_ID NOT BETWEEN -32768 AND 32767) AS AIRPORT_ID FROM weather
    ) UNPIVOT (bad_rows FOR column_name IN (STATION, TSUN, SNOW, SNWD, TAVG, TMAX, TMIN, WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08,
                                             WT09, WT10, AIRPORT_ID))
),
domain_violations AS (
    SELECT table_name, column_name, CAST(bad_rows AS BIGINT) AS bad_rows FROM domain_counts WHERE bad_rows > 0
)
