WITH latest AS (
    SELECT id, title, tags, reactions, comments, published_at, url
    FROM listed_articles
    WHERE counted AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, crawl_id DESC, page DESC, position DESC
    ) = 1
)
SELECT *, if(id IN (SELECT id FROM articles), 'replaced', 'inserted') AS change FROM latest
UNION ALL
SELECT *, 'kept' FROM articles ANTI JOIN latest USING (id)
