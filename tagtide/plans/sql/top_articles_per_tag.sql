SELECT tag,
       row_number() OVER (PARTITION BY tag ORDER BY reactions DESC NULLS LAST, id)::INT AS rank,
       id, reactions
FROM (SELECT tag, id, max(reactions) AS reactions FROM holdings GROUP BY tag, id)
QUALIFY rank <= 6
