WITH latest AS (
    SELECT id, tags
    FROM listed_articles
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, crawl_id DESC, page DESC, position DESC
    ) = 1
)
SELECT tag, count(*) AS count
FROM (
    SELECT tag
    FROM (SELECT id, unnest(tags) AS tag FROM latest)
    WHERE tag IS NOT NULL AND lower(tag) NOT IN (SELECT lower(tag) FROM stop_tags)
    QUALIFY count(*) OVER (PARTITION BY id) >= 2
)
GROUP BY tag
