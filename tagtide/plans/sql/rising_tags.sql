SELECT tag,
       count(*) FILTER (age < 28) AS recent,
       count(*) FILTER (age BETWEEN 28 AND 55) AS earlier,
       (recent + 1) / (earlier + 1) AS growth,
       min(day) AS first_day
FROM (
    SELECT day, (SELECT max(day) FROM corpus) - day AS age, unnest(clean_tags) AS tag
    FROM corpus
    WHERE day IS NOT NULL
)
GROUP BY tag
HAVING recent + earlier >= 5
