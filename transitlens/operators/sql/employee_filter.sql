WITH parts AS (SELECT line_no, string_split(value, ',') AS p FROM employee_lines),
parsed AS (
    SELECT line_no, p[1] AS name, p[2] AS dept,
           CASE WHEN regexp_matches(p[3], '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_extract(p[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS salary
    FROM parts
)
SELECT * FROM parsed WHERE dept = 'Doctor' AND salary > 40000
