SELECT file_name, line_no, STATION, NAME, DATE, AWND, PGTM, PRCP, TSUN, SNOW, SNWD, TAVG, TMAX, TMIN,
       WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08, WT09, WT10
FROM weather_lines
