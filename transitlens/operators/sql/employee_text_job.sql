WITH parts AS (SELECT string_split(value, ',') AS p FROM employee_lines)
SELECT p[1] AS name FROM parts
WHERE p[2] = 'Doctor'
  AND CASE WHEN regexp_matches(p[3], '^\s*[+-]?[0-9]+\s*$')
           THEN TRY_CAST(regexp_extract(p[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END > 40000
