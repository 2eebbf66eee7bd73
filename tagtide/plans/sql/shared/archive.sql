-- Archive events with their file's hour, and whether that lies in the three days before the last.
SELECT *, coalesce(max(file_hour::DATE) OVER () - file_hour::DATE BETWEEN 1 AND 3, false) AS recent
FROM (
    SELECT event_id, file_name, type, actor_id, e.repo.name AS repo, payload, created_at, t.moment,
           if(regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz'),
              try_strptime(file_name, '%Y-%m-%d-%H.json.gz'), NULL) AS file_hour
    FROM archive_events e
    LEFT JOIN real_times t ON t.text = e.created_at
)
