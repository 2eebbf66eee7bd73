WITH crawls AS (
    SELECT crawl_id,
           coalesce(min(page) FILTER (json_array_length(doc) = 0) - 1, 20) AS expected_pages,
           count(*) FILTER (json_array_length(doc) = 0) > 0 AS ended,
           count(*) FILTER (counted) AS landed,
           count(*) FILTER (counted AND doc IS NULL) AS broken_pages
    FROM paged
    WHERE page BETWEEN 1 AND 20
    GROUP BY crawl_id
)
SELECT crawl_id, ended, expected_pages, expected_pages - landed AS missing_pages, broken_pages,
       (SELECT count(*) FROM listed_articles a WHERE a.crawl_id = crawls.crawl_id AND counted)
           AS articles
FROM crawls
