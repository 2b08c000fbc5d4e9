-- feed rows
SELECT * FROM line
