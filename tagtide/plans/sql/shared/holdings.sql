-- Each corpus row once per distinct tag.
SELECT *, unnest(list_distinct(clean_tags)) AS tag FROM corpus
