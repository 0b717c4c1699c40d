SELECT * FROM u_location
