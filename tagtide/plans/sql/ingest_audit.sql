WITH units AS (
    SELECT 'pages' AS source,
           CASE WHEN NOT counted THEN 'past_end' WHEN doc IS NULL THEN 'broken' ELSE 'kept' END
               AS outcome
    FROM paged
    UNION ALL
    SELECT 'stories',
           CASE WHEN id NOT IN (SELECT id FROM story_items) THEN 'no_item'
                WHEN id NOT IN (SELECT polled_id FROM items) THEN 'no_object'
                ELSE 'kept' END
    FROM (SELECT DISTINCT id FROM entries)
    UNION ALL
    SELECT 'events',
           CASE WHEN NOT recent THEN 'out_of_range'
                WHEN type <> 'WatchEvent' THEN 'other_type'
                ELSE 'kept' END
    FROM archive
),
possible AS (
    SELECT 'pages' AS source, unnest(['past_end', 'broken', 'kept']) AS outcome
    UNION ALL SELECT 'stories', unnest(['no_item', 'no_object', 'kept'])
    UNION ALL SELECT 'events', unnest(['out_of_range', 'other_type', 'kept'])
)
SELECT source, outcome, count(units.outcome) AS n
FROM possible
LEFT JOIN units USING (source, outcome)
GROUP BY source, outcome
