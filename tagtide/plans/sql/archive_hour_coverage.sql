WITH hours AS (
    SELECT unnest(generate_series(min(file_hour), max(file_hour), INTERVAL 1 HOUR)) AS start
    FROM archive
)
SELECT start::DATE AS day, hour(start)::INT AS hour,
       count(file_hour) > 0 AS present,
       count(file_hour) AS events,
       count(file_hour) FILTER (type = 'WatchEvent') AS stars,
       count(file_hour) FILTER (moment IS NULL) AS bad_times,
       count(file_hour) FILTER (date_trunc('hour', moment) <> start) AS off_hour
FROM hours
LEFT JOIN archive ON file_hour = start
GROUP BY start
