WITH words AS (
    SELECT time, unnest(list_distinct(list_transform(
               regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda word: lower(word)
           ))) AS word
    FROM messages
    WHERE time >= 0
)
SELECT window_start, tag, count(*) AS mentions
FROM (SELECT word, (time // 21600 - unnest([0, 1, 2, 3])) * 21600 AS window_start FROM words)
JOIN ranking ON lower(tag) = word
WHERE rank <= 100
GROUP BY window_start, tag
