-- Every real UTC time that the tables hold as text.
SELECT text, moment
FROM (
    SELECT text, try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') AS moment
    FROM (
        SELECT published_at AS text FROM articles
        UNION SELECT created_at FROM stars
        UNION SELECT created_at FROM archive_events
    )
)
WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = text AND year(moment) BETWEEN 1 AND 9999
