SELECT polled_id, id, title, score, time,
       to_json({'id': id, 'title': title, 'score': score, 'time': time})::VARCHAR AS value
FROM items
WHERE polled_id IN (SELECT id FROM entries WHERE feed = 'new' AND position <= 30)
