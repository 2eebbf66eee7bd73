SELECT tag, rank, generate_subscripts(unit, 1)::INT AS position, unnest(unit) AS value
FROM ranking
JOIN vectors USING (tag)
WHERE rank <= 100
