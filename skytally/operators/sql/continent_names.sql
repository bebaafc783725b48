SELECT *
FROM (VALUES
    ('NA', 'North America'), ('SA', 'South America'), ('EU', 'Europe'),
    ('AS', 'Asia'), ('AF', 'Africa'), ('OC', 'Australia')
) AS labels (continent, continent_name)
