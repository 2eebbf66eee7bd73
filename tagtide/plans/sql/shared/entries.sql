-- The non-null ids of the three feeds, with their positions.
SELECT * FROM (
    SELECT poll_id, feed, polled_at, unnest(ids) AS id, generate_subscripts(ids, 1)::INT AS position
    FROM feed_polls
    WHERE feed IN ('top', 'new', 'best')
)
WHERE id IS NOT NULL
