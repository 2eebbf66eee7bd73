SELECT e.repo.name AS repo,
       count(DISTINCT event_id) AS events,
       count(DISTINCT actor_id) AS actors,
       count(*) FILTER (type = 'WatchEvent') AS star_rows,
       count(DISTINCT actor_id) FILTER (type = 'WatchEvent') AS stargazers
FROM archive_events e
WHERE e.repo.name IS NOT NULL
GROUP BY e.repo.name
