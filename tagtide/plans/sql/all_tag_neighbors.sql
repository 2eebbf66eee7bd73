WITH nearest AS (SELECT * FROM closest WHERE rank <= 8)
SELECT a.tag, a.rank, a.neighbor, a.similarity, b.tag IS NOT NULL AS mutual
FROM nearest a
LEFT JOIN nearest b ON b.tag = a.neighbor AND b.neighbor = a.tag
