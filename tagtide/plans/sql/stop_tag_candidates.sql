WITH held AS (
    SELECT row_id, unnest(list_distinct(list_transform(tags, lambda tag: lower(tag)))) AS tag
    FROM (SELECT tags, row_number() OVER () AS row_id FROM articles)
),
weights AS (
    SELECT a.tag, count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS weight
    FROM held a
    JOIN held b ON a.row_id = b.row_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag
)
SELECT tag, articles, count(weight) AS partners,
       coalesce(sum(weight * log2(1 / weight)), 0) AS entropy,
       tag IN (SELECT lower(tag) FROM stop_tags) AS is_stop
FROM (SELECT tag, count(*) AS articles FROM held GROUP BY tag HAVING count(*) >= 5)
LEFT JOIN weights USING (tag)
GROUP BY tag, articles
