-- Articles with two or more tags left after cleaning; row_id tells repeated rows apart.
SELECT *, row_number() OVER () AS row_id
FROM (
    SELECT a.*, t.moment::DATE AS day,
           list_filter(
               tags, lambda tag: tag IS NOT NULL AND NOT list_contains(s.stops, lower(tag))
           ) AS clean_tags
    FROM (SELECT coalesce(list(lower(tag)), []) AS stops FROM stop_tags) s, articles a
    LEFT JOIN real_times t ON t.text = a.published_at
)
WHERE len(clean_tags) >= 2
