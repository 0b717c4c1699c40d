SELECT ID,
       CAST(((DEP_TIME - CRS_DEP_TIME + 720) % 1440 + 1440) % 1440 - 720 AS INTEGER) AS DEP_DELAY,
       CAST(((ARR_TIME - CRS_ARR_TIME + 720) % 1440 + 1440) % 1440 - 720 AS INTEGER) AS ARR_DELAY
FROM flight
