WITH candidates AS (
    SELECT 'tags' AS source, label, count(*) AS value, NULL::BIGINT AS id
    FROM (SELECT unnest(tags) AS label FROM listed_articles WHERE counted)
    GROUP BY label
    UNION ALL
    SELECT 'stories', title, score, id FROM listed_stories
    UNION ALL
    SELECT 'repos', repo, count(*), NULL
    FROM archive
    WHERE recent AND type = 'WatchEvent'
    GROUP BY repo
)
SELECT source,
       row_number() OVER (
           PARTITION BY source ORDER BY value DESC NULLS LAST, id NULLS LAST, label NULLS LAST
       )::INT AS rank,
       label, value
FROM candidates
QUALIFY rank <= 20
