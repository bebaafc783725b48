-- uses: plane_editions
SELECT f.record_id, f.aircraft_code, p.aircraft_name
FROM flights AS f
LEFT JOIN plane_editions AS p ON p.edition = 'in use' AND p.aircraft_code = f.aircraft_code
