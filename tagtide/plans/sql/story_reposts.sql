WITH posts AS (
    SELECT rtrim(regexp_extract(url, '^[^?#]*'), '/') AS address, id,
           max(score) AS score, min(time) AS time
    FROM stories
    WHERE id IS NOT NULL
    GROUP BY address, id
)
SELECT address, count(*) AS posts, min(time) AS first_time, max(time) AS last_time,
       first(score ORDER BY time NULLS LAST, id) AS first_score, max(score) AS best_score
FROM posts
WHERE address <> ''
GROUP BY address
HAVING count(*) > 1
