SELECT f.ID, 'origin' AS ROLE, w.WEATHER_ID FROM flight f JOIN weather w ON w.AIRPORT_ID = f.ORIGIN_AIRPORT_ID AND w.DATE = f.DATE
UNION ALL
SELECT f.ID, 'destination' AS ROLE, w.WEATHER_ID FROM flight f JOIN weather w ON w.AIRPORT_ID = f.DEST_AIRPORT_ID AND w.DATE = f.DATE
