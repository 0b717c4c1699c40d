SELECT * FROM u_flight
