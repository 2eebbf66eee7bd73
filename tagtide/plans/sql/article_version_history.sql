WITH ordered AS (
    SELECT *, row_number() OVER seen AS place,
           row_number() OVER seen = 1
               OR title IS DISTINCT FROM lag(title) OVER seen
               OR tags IS DISTINCT FROM lag(tags) OVER seen
               OR reactions IS DISTINCT FROM lag(reactions) OVER seen
               OR comments IS DISTINCT FROM lag(comments) OVER seen AS changed
    FROM listed_articles
    WHERE id IS NOT NULL
    WINDOW seen AS (PARTITION BY id ORDER BY fetched_at, crawl_id, page, position)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY id ORDER BY place))::INT AS version FROM ordered
)
SELECT id, version, title, tags, reactions, comments, count(*) AS sightings,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM numbered
GROUP BY id, version, title, tags, reactions, comments
