SELECT tag AS tag_a, neighbor AS tag_b, together, jaccard,
       together * (SELECT count(*) FROM corpus) / (tag_rows * neighbor_rows) AS lift
FROM links
WHERE tag < neighbor
