SELECT ORIGIN_AIRPORT_ID, 'list' AS source,
       CAST(count(DISTINCT {'d': DISPLAY_AIRPORT_NAME, 'c': ORIGIN_CITY_NAME, 'n': NAME}) AS BIGINT) AS variants,
       CAST(min(line_no) AS BIGINT) AS first_line
FROM airport_list GROUP BY ORIGIN_AIRPORT_ID
HAVING count(DISTINCT {'d': DISPLAY_AIRPORT_NAME, 'c': ORIGIN_CITY_NAME, 'n': NAME}) >= 2
UNION ALL
SELECT ORIGIN_AIRPORT_ID, 'coords', CAST(count(DISTINCT {'d': DISPLAY_AIRPORT_NAME}) AS BIGINT), CAST(min(line_no) AS BIGINT)
FROM airport_coords GROUP BY ORIGIN_AIRPORT_ID HAVING count(DISTINCT {'d': DISPLAY_AIRPORT_NAME}) >= 2
