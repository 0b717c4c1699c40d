SELECT * FROM u_airport
