SELECT tag, count(*) AS cnt
FROM (SELECT unnest(tags) AS tag FROM articles)
GROUP BY tag
ORDER BY cnt DESC, tag NULLS LAST
LIMIT 20
