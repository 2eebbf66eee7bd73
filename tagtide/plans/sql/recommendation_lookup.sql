SELECT tag, row_number() OVER (ORDER BY tag)::INT AS menu_position,
       coalesce(list(neighbor ORDER BY rank) FILTER (rank IS NOT NULL), []) AS neighbors,
       arg_min(similarity, rank) AS best_similarity
FROM recommendations
GROUP BY tag
