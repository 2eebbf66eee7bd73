WITH daily AS (SELECT repo, day, count(*) AS stars FROM counted_stars GROUP BY repo, day)
SELECT d.repo, d.day, d.stars, coalesce(sum(p.stars), 0)::BIGINT AS prior_stars
FROM daily d
LEFT JOIN daily p ON p.repo = d.repo AND d.day - p.day BETWEEN 1 AND 7
WHERE d.stars >= 5 AND d.day >= (SELECT min(day) + 7 FROM daily)
GROUP BY d.repo, d.day, d.stars
HAVING 7 * d.stars >= 3 * prior_stars
