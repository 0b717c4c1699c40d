SELECT ID,
       CAST(CASE WHEN CRS_DEP_TIME = 2400 THEN 0 ELSE floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 END AS INTEGER) AS CRS_DEP_TIME,
       CAST(CASE WHEN DEP_TIME = 2400 THEN 0 ELSE floor(DEP_TIME / 100) * 60 + DEP_TIME % 100 END AS INTEGER) AS DEP_TIME,
       CAST(CASE WHEN CRS_ARR_TIME = 2400 THEN 0 ELSE floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 END AS INTEGER) AS CRS_ARR_TIME,
       CAST(CASE WHEN ARR_TIME = 2400 THEN 0 ELSE floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 END AS INTEGER) AS ARR_TIME
FROM u_flight_raw
