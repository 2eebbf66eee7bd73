-- Listing pages with their JSON array, if any, and whether they come before their crawl's end.
SELECT *, page BETWEEN 1 AND 20 AND page < coalesce(
           min(page) FILTER (json_array_length(doc) = 0 AND page >= 1) OVER (PARTITION BY crawl_id),
           21
       ) AS counted
FROM (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'ARRAY', body, NULL) AS doc
    FROM article_pages
)
