WITH starred AS (
    SELECT *, count(*) OVER (PARTITION BY repo) AS stargazers
    FROM (
        SELECT DISTINCT e.repo.name AS repo, actor_id
        FROM archive_events e
        WHERE type = 'WatchEvent' AND actor_id IS NOT NULL
    )
),
pairs AS (
    SELECT a.repo, b.repo AS neighbor, count(*) AS together,
           count(*) / (a.stargazers + b.stargazers - count(*)) AS jaccard
    FROM starred a
    JOIN starred b ON a.actor_id = b.actor_id AND a.repo <> b.repo
    GROUP BY a.repo, b.repo, a.stargazers, b.stargazers
    HAVING count(*) >= 2
)
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY jaccard DESC, neighbor)::INT AS rank,
       neighbor, together, jaccard
FROM pairs
QUALIFY rank <= 6
