WITH aged AS (SELECT row_id, tag, (SELECT max(day) FROM corpus) - day AS age FROM holdings)
SELECT a.tag AS tag_a, b.tag AS tag_b,
       count(*) FILTER (a.age < 28) AS recent,
       count(*) FILTER (a.age BETWEEN 28 AND 55) AS earlier,
       (recent + 1) / (earlier + 1) AS growth
FROM aged a
JOIN aged b ON a.row_id = b.row_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
HAVING recent + earlier >= 5
