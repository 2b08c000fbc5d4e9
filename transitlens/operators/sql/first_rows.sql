-- feed rows
SELECT * FROM road WHERE pos < 20
