SELECT ORIGIN_AIRPORT_ID, DISPLAY_AIRPORT_NAME, LATITUDE, LONGITUDE FROM coords_collapsed
