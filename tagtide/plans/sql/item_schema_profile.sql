WITH members AS (
    SELECT field, kind
    FROM (
        SELECT polled_id, unnest(json_keys(o)) AS field, unnest(json_type(o, '$.*')) AS kind,
               generate_subscripts(json_keys(o), 1) AS position
        FROM items
    )
    QUALIFY position = max(position) OVER (PARTITION BY polled_id, field)
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n,
       count(*) / (SELECT count(*) FROM items) AS share
FROM members
GROUP BY field, json_type
