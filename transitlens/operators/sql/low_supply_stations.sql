-- feed rows
SELECT * FROM bike WHERE bikes_available <= 3
