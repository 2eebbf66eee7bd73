-- For each tag with a vector, all others in order of cosine.
SELECT a.tag, b.tag AS neighbor, list_dot_product(a.unit, b.unit) AS similarity,
       row_number() OVER (PARTITION BY a.tag ORDER BY round(similarity, 9) DESC, b.tag)::INT AS rank
FROM vectors a
JOIN vectors b ON a.tag <> b.tag
