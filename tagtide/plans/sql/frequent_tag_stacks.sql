WITH RECURSIVE subsets AS (
    SELECT row_id, [tag] AS tags FROM holdings
    UNION ALL
    SELECT row_id, list_append(s.tags, h.tag)
    FROM subsets s
    JOIN holdings h USING (row_id)
    WHERE len(s.tags) < 4 AND h.tag > s.tags[-1]
),
frequent AS (SELECT tags, count(*) AS articles FROM subsets GROUP BY tags HAVING count(*) >= 5),
rests AS (
    SELECT tags, articles, list_filter(tags, lambda tag: tag <> member) AS rest
    FROM (SELECT *, unnest(tags) AS member FROM frequent)
)
SELECT s.tags, len(s.tags)::INT AS size, s.articles, max(s.articles / r.articles) AS confidence
FROM rests s
JOIN frequent r ON r.tags = s.rest
GROUP BY s.tags, s.articles
