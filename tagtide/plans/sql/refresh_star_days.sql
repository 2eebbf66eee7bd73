WITH incoming AS (
    SELECT moment::DATE AS day, repo
    FROM archive
    WHERE type = 'WatchEvent' AND repo IS NOT NULL AND moment IS NOT NULL
)
SELECT day, repo, count(*) AS stars, 'archive' AS origin FROM incoming GROUP BY day, repo
UNION ALL
SELECT day, repo, count(*), 'stored'
FROM counted_stars ANTI JOIN incoming USING (day)
GROUP BY day, repo
