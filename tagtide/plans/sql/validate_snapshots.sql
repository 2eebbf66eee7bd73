WITH checks AS (
    SELECT 'articles' AS source,
           ['repeated_id', 'no_title', 'bad_count', 'bad_time', 'no_tags'] AS rules,
           count(*) AS checked,
           [count(*) FILTER (copies > 1),
            count(*) FILTER (coalesce(title, '') = ''),
            count(*) FILTER (coalesce(reactions, -1) < 0 OR coalesce(comments, -1) < 0),
            count(*) FILTER (moment IS NULL),
            count(*) FILTER (coalesce(len(tags), 0) = 0)] AS failures
    FROM (SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM articles)
    LEFT JOIN real_times ON text = published_at
    UNION ALL
    SELECT 'stories', ['repeated_id', 'no_title', 'bad_count', 'bad_time', 'no_id'], count(*),
           [count(*) FILTER (copies > 1),
            count(*) FILTER (coalesce(title, '') = ''),
            count(*) FILTER (coalesce(score, -1) < 0 OR coalesce(comments, -1) < 0),
            count(*) FILTER (coalesce(time, -1) < 0),
            count(*) FILTER (id IS NULL)]
    FROM (SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM stories)
    UNION ALL
    SELECT 'stars', ['bad_type', 'bad_repo', 'bad_time'], count(*),
           [count(*) FILTER (type IS DISTINCT FROM 'WatchEvent'),
            count(*) FILTER (NOT regexp_full_match(coalesce(repo, ''), '[^/]+/[^/]+')),
            count(*) FILTER (moment IS NULL)]
    FROM stars
    LEFT JOIN real_times ON text = created_at
)
SELECT source, unnest(rules) AS rule, checked, unnest(failures) AS failed FROM checks
