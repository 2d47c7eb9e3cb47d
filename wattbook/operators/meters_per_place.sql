-- Active and retired meters of every place.
SELECT p.place_id, p.name, count(*) FILTER (WHERE m.active) AS active, count(*) FILTER (WHERE NOT m.active) AS retired
FROM places p LEFT JOIN meters m ON m.place_id = p.place_id GROUP BY p.place_id, p.name
