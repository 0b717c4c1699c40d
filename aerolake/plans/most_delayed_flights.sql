SELECT CAST(row_number() OVER (ORDER BY f.ARR_TIME - f.CRS_ARR_TIME DESC, f.ID) AS INTEGER) AS RANK,
       a.UNIQUE_CARRIER_NAME AS CARRIER, o.AIRPORT_NAME AS ORIGIN_AIRPORT_NAME, d.AIRPORT_NAME AS DEST_AIRPORT_NAME,
       ol.CITY AS ORIGIN_CITY, ol.STATE AS ORIGIN_STATE, dl.CITY AS DEST_CITY, dl.STATE AS DEST_STATE, f.DATE,
       printf('%02d:%02d:00', f.CRS_DEP_TIME // 60, f.CRS_DEP_TIME % 60) AS CRS_DEP_TIME,
       printf('%02d:%02d:00', f.DEP_TIME // 60, f.DEP_TIME % 60) AS DEP_TIME,
       printf('%02d:%02d:00', f.CRS_ARR_TIME // 60, f.CRS_ARR_TIME % 60) AS CRS_ARR_TIME,
       printf('%02d:%02d:00', f.ARR_TIME // 60, f.ARR_TIME % 60) AS ARR_TIME,
       printf('%02d:%02d:00', (f.ARR_TIME - f.CRS_ARR_TIME) // 60, (f.ARR_TIME - f.CRS_ARR_TIME) % 60) AS DELAY_DURATION
FROM flight f
JOIN airport d ON f.DEST_AIRPORT_ID = d.AIRPORT_ID JOIN location dl ON d.LOCATION_ID = dl.LOCATION_ID
JOIN airport o ON f.ORIGIN_AIRPORT_ID = o.AIRPORT_ID JOIN location ol ON o.LOCATION_ID = ol.LOCATION_ID
JOIN aircraft af ON f.AIRCRAFT_ID = af.AIRCRAFT_ID
JOIN airline a ON a.AIRLINE_ID = af.AIRLINE_ID
WHERE f.CRS_ARR_TIME < f.ARR_TIME
ORDER BY f.ARR_TIME - f.CRS_ARR_TIME DESC, f.ID
LIMIT 5
