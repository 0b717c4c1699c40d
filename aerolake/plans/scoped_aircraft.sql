SELECT * FROM aircraft
