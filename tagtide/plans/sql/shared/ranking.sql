SELECT tag, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank
FROM (SELECT unnest(clean_tags) AS tag FROM corpus)
GROUP BY tag
