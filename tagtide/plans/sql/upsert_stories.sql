WITH updates AS (SELECT * FROM items WHERE len(json_keys(o)) > 0)
SELECT polled_id AS id, title, try_cast(score AS INT) AS score, comments, time, url,
       if(polled_id IN (SELECT id FROM stories), 'replaced', 'inserted') AS change
FROM updates
WHERE (o -> 'deleted')::VARCHAR IS DISTINCT FROM 'true'
UNION ALL
SELECT s.*, 'kept' FROM stories s ANTI JOIN updates ON polled_id = s.id
