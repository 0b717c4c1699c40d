SELECT * FROM u_aircraft
