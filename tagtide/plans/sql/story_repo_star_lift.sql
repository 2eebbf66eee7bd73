WITH linking AS (
    SELECT DISTINCT id, regexp_extract(url, '^https://code\.example/([^/?#]+/[^/?#]+)', 1) AS repo,
           time
    FROM stories
    WHERE id IS NOT NULL AND time IS NOT NULL
)
SELECT id, repo, time,
       count(*) FILTER (second < time AND second + 86400 >= time) AS stars_before,
       count(*) FILTER (second >= time AND second - 86400 < time) AS stars_after,
       stars_after - stars_before AS lift
FROM linking
LEFT JOIN counted_stars USING (repo)
WHERE repo <> ''
GROUP BY id, repo, time
