WITH lists AS (
    SELECT tag, coalesce(list(neighbor) FILTER (neighbor IS NOT NULL), []) AS neighbors,
           (SELECT coalesce(list(b.tag ORDER BY b.rank)[:6], [])
            FROM ranking b WHERE b.rank <= 7 AND b.tag <> r.tag) AS baseline
    FROM recommendations r
    GROUP BY tag
)
SELECT tag, len(neighbors)::INT AS recommended, count(*) AS articles,
       count(*) FILTER (list_has_any(clean_tags, neighbors)) AS hits,
       hits / count(*) AS hit_rate,
       count(*) FILTER (list_has_any(clean_tags, baseline)) AS baseline_hits
FROM lists
JOIN holdings USING (tag)
GROUP BY tag, recommended
