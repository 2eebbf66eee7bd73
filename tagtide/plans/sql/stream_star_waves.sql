WITH gaps AS (
    SELECT repo, second, second - lag(second) OVER (PARTITION BY repo ORDER BY second) AS gap
    FROM counted_stars
)
SELECT repo, min(second) AS first_star, max(second) AS last_star, count(*) AS stars
FROM (
    SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY repo ORDER BY second) AS wave
    FROM gaps
)
GROUP BY repo, wave
HAVING count(*) >= 5
