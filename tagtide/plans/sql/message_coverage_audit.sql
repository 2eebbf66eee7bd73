SELECT id, coalesce(sent, 0) AS messages, best_position,
       CASE WHEN best_position IS NULL THEN 'unlisted'
            WHEN sent > 1 THEN 'repeated'
            WHEN sent = 1 THEN 'delivered'
            WHEN best_position > 30 THEN 'below_cut'
            WHEN id NOT IN (SELECT polled_id FROM items) THEN 'no_item'
            ELSE 'lost' END AS status
FROM (SELECT id, count(*) AS sent FROM messages WHERE id IS NOT NULL GROUP BY id)
FULL JOIN (
    SELECT id, min(position) AS best_position FROM entries WHERE feed = 'new' GROUP BY id
) USING (id)
