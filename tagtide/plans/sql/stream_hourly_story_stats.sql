SELECT time - time % 3600 AS hour_start, count(*) AS messages, count(DISTINCT id) AS stories,
       max(score) AS max_score
FROM messages
WHERE id IS NOT NULL AND time >= 0
GROUP BY hour_start
