-- Each delivered line, with its payload as a JSON document if the line is valid.
SELECT * EXCLUDE (document), CASE
    WHEN json_type(document) = 'OBJECT'
     AND list_bool_and(list_transform(
        ['on_ground', 'altitude', 'ground_speed', 'vertical_speed', 'heading', 'position_time'],
        lambda field: coalesce(json_type(document, field), 'NULL') = 'NULL'
            OR (json_type(document, field) IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(document, field) AS BIGINT) IS NOT NULL)))
     AND list_bool_and(list_transform(
        ['latitude', 'longitude'],
        lambda field: coalesce(json_type(document, field), 'NULL')
            IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')))
    THEN document
END AS document
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM feed_lines)
