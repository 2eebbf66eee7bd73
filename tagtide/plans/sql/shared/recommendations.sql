SELECT r.tag, kept.neighbor, round(kept.similarity, 3) AS similarity, kept.place AS rank
FROM ranking r
JOIN vectors USING (tag)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY rank)::INT AS place
    FROM closest
    WHERE rank <= 20 AND neighbor IN (SELECT tag FROM ranking WHERE rank <= 100)
    QUALIFY place <= 6
) kept USING (tag)
WHERE r.rank <= 40
