-- feed rows
SELECT * FROM line WHERE status IS NOT NULL AND status NOT IN ('Good Service', 'Planned Closure')
