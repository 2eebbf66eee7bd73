-- The items whose payload is a JSON object; absent counts are 0 and an absent URL is empty.
SELECT polled_id, o,
       try_cast(if(json_type(o, 'id') LIKE '%INT', o ->> 'id', NULL) AS BIGINT) AS id,
       if(json_type(o, 'title') = 'VARCHAR', o ->> 'title', NULL) AS title,
       CASE WHEN NOT json_exists(o, 'score') THEN 0
            WHEN json_type(o, 'score') LIKE '%INT' THEN try_cast(o ->> 'score' AS BIGINT)
       END AS score,
       CASE WHEN NOT json_exists(o, 'descendants') THEN 0
            WHEN json_type(o, 'descendants') LIKE '%INT' THEN try_cast(o ->> 'descendants' AS INT)
       END AS comments,
       try_cast(if(json_type(o, 'time') LIKE '%INT', o ->> 'time', NULL) AS BIGINT) AS time,
       CASE WHEN NOT json_exists(o, 'url') THEN ''
            WHEN json_type(o, 'url') = 'VARCHAR' THEN o ->> 'url'
       END AS url
FROM (SELECT id AS polled_id, try_cast(payload AS JSON) AS o FROM story_items)
WHERE json_type(o) = 'OBJECT'
