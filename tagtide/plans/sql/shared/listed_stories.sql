SELECT id, title, try_cast(score AS INT) AS score, comments, time, url
FROM items
WHERE polled_id IN (SELECT id FROM entries)
