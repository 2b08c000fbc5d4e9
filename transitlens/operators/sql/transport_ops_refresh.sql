-- feed rows
SELECT * FROM scorecard
