SELECT repo, count(*) AS stars
FROM stars
GROUP BY repo
ORDER BY count(*) DESC, repo NULLS LAST
LIMIT 20
