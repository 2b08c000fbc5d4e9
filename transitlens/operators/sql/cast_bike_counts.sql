-- feed rows
SELECT * FROM bike
