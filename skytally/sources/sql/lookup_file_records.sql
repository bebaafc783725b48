-- The fields of every line in the next edition of the three lookup files.
SELECT lookup, list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS fields
FROM (
    SELECT 'airports' AS lookup, line_text FROM airport_lines
    UNION ALL SELECT 'planes', line_text FROM plane_lines
    UNION ALL SELECT 'airlines', line_text FROM airline_lines
)
