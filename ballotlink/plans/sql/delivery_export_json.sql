SELECT * FROM delivered
