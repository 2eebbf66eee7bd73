SELECT moment::DATE AS day, repo, count(DISTINCT event_id) AS stars
FROM archive
WHERE type = 'WatchEvent' AND repo IS NOT NULL AND moment IS NOT NULL
GROUP BY day, repo
