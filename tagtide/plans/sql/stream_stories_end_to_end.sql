SELECT id, title, score, time
FROM items
WHERE polled_id IN (SELECT id FROM entries WHERE feed = 'new' AND position <= 30)
