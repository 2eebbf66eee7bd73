SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, neighbor)::INT AS rank,
       neighbor, together, jaccard
FROM links
WHERE neighbor IN (SELECT tag FROM ranking r WHERE r.rank <= 100)
QUALIFY rank <= 6
