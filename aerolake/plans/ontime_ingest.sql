SELECT * FROM ontime
