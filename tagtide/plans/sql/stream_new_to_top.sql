SELECT n.id, first_new, min(t.polled_at) AS first_top
FROM (SELECT id, min(polled_at) AS first_new FROM entries WHERE feed = 'new' GROUP BY id) n
LEFT JOIN entries t
    ON t.id = n.id AND t.feed = 'top'
    AND epoch_us(t.polled_at) - epoch_us(first_new) BETWEEN 0 AND 86400000000
GROUP BY n.id, first_new
