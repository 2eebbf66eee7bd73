WITH crawled AS (SELECT tags, row_number() OVER () AS row_id FROM listed_articles WHERE counted),
raw_tags AS (SELECT row_id, unnest(tags) AS tag FROM crawled),
starred AS (SELECT repo FROM archive WHERE recent AND type = 'WatchEvent'),
clean_counts AS (
    SELECT count(*) AS n
    FROM (
        SELECT tag FROM raw_tags
        WHERE tag IS NOT NULL AND lower(tag) NOT IN (SELECT lower(tag) FROM stop_tags)
        QUALIFY count(*) OVER (PARTITION BY row_id) >= 2
    )
    GROUP BY tag
)
SELECT 'articles' AS output, count(*) AS n_rows FROM crawled
UNION ALL SELECT 'stories', count(*) FROM listed_stories
UNION ALL SELECT 'stars', count(*) FROM starred
UNION ALL SELECT 'top_tags', least(count(*), 20) FROM (SELECT DISTINCT tag FROM raw_tags)
UNION ALL SELECT 'top_stories', least(count(*), 20) FROM listed_stories
UNION ALL SELECT 'top_repos', least(count(*), 20) FROM (SELECT DISTINCT repo FROM starred)
UNION ALL SELECT 'trend', least(count(*), 30) FROM clean_counts
UNION ALL SELECT 'clusters', least(count(*), 100) FROM clean_counts WHERE n >= 5
UNION ALL SELECT 'recommend', least(count(*), 40) FROM clean_counts WHERE n >= 5
