SELECT event_id, type, actor_id, repo, payload, moment::TIMESTAMPTZ AS created_at,
       count(*) AS copies, arg_min(file_name, file_hour) AS first_file
FROM archive
WHERE file_hour IS NOT NULL AND event_id IS NOT NULL AND moment IS NOT NULL
GROUP BY event_id, type, actor_id, repo, payload, moment
