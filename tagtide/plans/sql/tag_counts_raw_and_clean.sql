SELECT tag, raw_count, coalesce(count, 0) AS clean_count,
       lower(tag) IN (SELECT lower(tag) FROM stop_tags) AS is_stop
FROM (
    SELECT tag, count(*) AS raw_count
    FROM (SELECT unnest(tags) AS tag FROM articles)
    WHERE tag IS NOT NULL
    GROUP BY tag
)
LEFT JOIN ranking USING (tag)
