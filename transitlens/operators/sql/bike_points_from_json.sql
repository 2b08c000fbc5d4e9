-- feed rows
SELECT * FROM bike_raw
