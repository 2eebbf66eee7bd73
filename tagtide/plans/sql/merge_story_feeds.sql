SELECT id,
       count(DISTINCT poll_id) FILTER (feed = 'top') AS top_polls,
       count(DISTINCT poll_id) FILTER (feed = 'new') AS new_polls,
       count(DISTINCT poll_id) FILTER (feed = 'best') AS best_polls,
       min(position) FILTER (feed = 'top') AS top_position,
       min(polled_at) AS first_seen,
       max(polled_at) AS last_seen
FROM entries
GROUP BY id
