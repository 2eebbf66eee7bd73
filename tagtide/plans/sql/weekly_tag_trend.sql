WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, tag, count(*) AS count
    FROM (SELECT day, unnest(clean_tags) AS tag FROM corpus WHERE day IS NOT NULL)
    GROUP BY ALL
)
SELECT w.week, w.tag, w.count,
       row_number() OVER (PARTITION BY w.week ORDER BY w.count DESC, w.tag)::INT AS rank,
       w.count / sum(w.count) OVER (PARTITION BY w.week) AS share,
       coalesce(p.count, 0) AS previous_count
FROM weekly w
LEFT JOIN weekly p ON p.tag = w.tag AND p.week = w.week - 7
QUALIFY rank <= 30
