WITH held(source, is_new, content) AS (
    SELECT 'articles', false, json_array(id, title, tags, reactions, comments, published_at, url)
    FROM articles
    UNION ALL
    SELECT 'articles', true, json_array(id, title, tags, reactions, comments, published_at, url)
    FROM listed_articles WHERE counted
    UNION ALL
    SELECT 'stories', false, json_array(id, title, score, comments, time, url) FROM stories
    UNION ALL
    SELECT 'stories', true, json_array(id, title, score, comments, time, url) FROM listed_stories
    UNION ALL
    SELECT 'stars', false, json_array(type, repo, created_at) FROM stars
    UNION ALL
    SELECT 'stars', true, json_array(type, repo, created_at)
    FROM archive WHERE recent AND type = 'WatchEvent'
),
copies AS (
    SELECT source, count(*) FILTER (NOT is_new) AS m, count(*) FILTER (is_new) AS n
    FROM held GROUP BY source, content
    UNION ALL
    SELECT unnest(['articles', 'stories', 'stars']), 0, 0
)
SELECT source, sum(m)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after,
       sum(least(m, n))::BIGINT AS unchanged,
       rows_before - unchanged AS removed, rows_after - unchanged AS added
FROM copies
GROUP BY source
