WITH texts AS (
    SELECT 'story' AS kind, title AS text FROM stories
    UNION ALL
    SELECT 'star', substr(repo, strpos(repo, '/') + 1) FROM stars WHERE contains(repo, '/')
),
words AS (
    SELECT kind, unnest(list_distinct(list_transform(
               regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda word: lower(word)
           ))) AS word
    FROM texts
),
counts AS (
    SELECT tag, count AS article_count,
           count(*) FILTER (kind = 'story') AS story_count,
           count(*) FILTER (kind = 'star') AS star_count
    FROM ranking
    LEFT JOIN words ON word = lower(tag)
    WHERE rank <= 100
    GROUP BY tag, count
)
SELECT *, (article_count / sum(article_count) OVER ()
           + story_count / greatest(sum(story_count) OVER (), 1)
           + star_count / greatest(sum(star_count) OVER (), 1)) / 3 AS attention
FROM counts
