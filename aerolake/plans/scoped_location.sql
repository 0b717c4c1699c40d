SELECT * FROM location
