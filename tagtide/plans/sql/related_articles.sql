WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, unnest(clean_tags) AS tag FROM corpus)
),
pairs AS (
    SELECT a.id, b.id AS neighbor, count(*)::INT AS together,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM held a
    JOIN held b ON a.tag = b.tag AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, neighbor)::INT AS rank,
       neighbor, together, jaccard
FROM pairs
QUALIFY rank <= 6
