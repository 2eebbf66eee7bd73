WITH ends AS (
    SELECT first(tags ORDER BY fetched_at, crawl_id, page, position) AS old_tags,
           last(tags ORDER BY fetched_at, crawl_id, page, position) AS new_tags
    FROM listed_articles
    WHERE id IS NOT NULL AND tags IS NOT NULL
    GROUP BY id
)
SELECT tag,
       count(*) FILTER (NOT list_contains(old_tags, tag)) AS added,
       count(*) FILTER (NOT list_contains(new_tags, tag)) AS removed
FROM (SELECT *, unnest(list_distinct(old_tags || new_tags)) AS tag FROM ends)
GROUP BY tag
HAVING added + removed > 0
