-- The stored stars that have a name and a real time.
SELECT repo, moment::DATE AS day, epoch(moment)::BIGINT AS second
FROM stars
JOIN real_times ON text = created_at
WHERE repo IS NOT NULL
