SELECT * FROM u_airline
