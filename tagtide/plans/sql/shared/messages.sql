-- Every message, with nulls for what cannot be read.
SELECT msg_partition, msg_offset, appended_at, value,
       try_cast(if(json_type(o, 'id') LIKE '%INT', o ->> 'id', NULL) AS BIGINT) AS id,
       if(json_type(o, 'title') = 'VARCHAR', o ->> 'title', NULL) AS title,
       try_cast(if(json_type(o, 'score') LIKE '%INT', o ->> 'score', NULL) AS BIGINT) AS score,
       try_cast(if(json_type(o, 'time') LIKE '%INT', o ->> 'time', NULL) AS BIGINT) AS time
FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS o FROM story_messages)
