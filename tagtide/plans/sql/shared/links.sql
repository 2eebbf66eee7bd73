-- Pairs of different tags that share a corpus row, in both directions.
WITH holders AS (SELECT tag, count(*) AS n FROM holdings GROUP BY tag)
SELECT a.tag, b.tag AS neighbor, count(*) AS together, ha.n AS tag_rows, hb.n AS neighbor_rows,
       count(*) / (ha.n + hb.n - count(*)) AS jaccard
FROM holdings a
JOIN holdings b ON a.row_id = b.row_id AND a.tag <> b.tag
JOIN holders ha ON ha.tag = a.tag
JOIN holders hb ON hb.tag = b.tag
GROUP BY a.tag, b.tag, ha.n, hb.n
