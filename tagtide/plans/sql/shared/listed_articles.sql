-- Every object on every page. Only JSON integers count as numbers and only strings as text.
SELECT fetched_at, crawl_id, page, position, counted,
       try_cast(if(json_type(o, 'id') LIKE '%INT', o ->> 'id', NULL) AS BIGINT) AS id,
       if(json_type(o, 'title') = 'VARCHAR', o ->> 'title', NULL) AS title,
       if(json_type(o, 'tag_list') = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(o, '$.tag_list[*]')),
          o ->> '$.tag_list[*]', NULL) AS tags,
       try_cast(if(json_type(o, 'positive_reactions_count') LIKE '%INT',
                   o ->> 'positive_reactions_count', NULL) AS INT) AS reactions,
       try_cast(if(json_type(o, 'comments_count') LIKE '%INT',
                   o ->> 'comments_count', NULL) AS INT) AS comments,
       if(json_type(o, 'published_at') = 'VARCHAR', o ->> 'published_at', NULL) AS published_at,
       if(json_type(o, 'url') = 'VARCHAR', o ->> 'url', NULL) AS url
FROM (
    SELECT *, unnest(elements) AS o, generate_subscripts(elements, 1) AS position
    FROM (SELECT * EXCLUDE (body, doc), json_extract(doc, '$[*]') AS elements FROM paged)
)
WHERE json_type(o) = 'OBJECT'
