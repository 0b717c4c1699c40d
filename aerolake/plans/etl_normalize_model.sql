SELECT * FROM flight
