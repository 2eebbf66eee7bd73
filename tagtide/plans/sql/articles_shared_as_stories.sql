WITH pages AS (
    SELECT id, rtrim(regexp_extract(url, '^[^?#]*'), '/') AS address,
           max(reactions) OVER (PARTITION BY id) AS reactions
    FROM articles
),
posts AS (SELECT *, rtrim(regexp_extract(url, '^[^?#]*'), '/') AS address FROM stories)
SELECT a.id AS article_id, count(DISTINCT s.id) AS stories, max(score) AS best_score,
       min(time) AS first_time, max(reactions) AS reactions
FROM pages a
JOIN posts s USING (address)
WHERE address <> '' AND s.id IS NOT NULL
GROUP BY a.id
