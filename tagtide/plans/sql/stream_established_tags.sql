SELECT tag, count(*) AS count, min(moment)::TIMESTAMPTZ AS first_seen,
       list(moment ORDER BY moment)[5]::TIMESTAMPTZ AS established_at,
       tag IN (SELECT tag FROM vectors) AS has_vector
FROM (SELECT unnest(clean_tags) AS tag, moment FROM corpus JOIN real_times ON text = published_at)
GROUP BY tag
HAVING count(*) >= 5
