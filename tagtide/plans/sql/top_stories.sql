SELECT title, score
FROM stories
ORDER BY score DESC NULLS LAST, id NULLS LAST, title NULLS LAST
LIMIT 20
