WITH RECURSIVE strong AS (
    SELECT tag, neighbor
    FROM links
    WHERE together >= 2 AND 10 * together >= tag_rows + neighbor_rows - together
),
reached AS (
    SELECT tag, tag AS member FROM ranking
    UNION
    SELECT r.tag, s.neighbor FROM reached r JOIN strong s ON s.tag = r.member
)
SELECT tag, min(member) AS family, count(*) AS size FROM reached GROUP BY tag
