SELECT * FROM airport
