WITH sites AS (
    SELECT regexp_replace(regexp_extract(lower(url), '^https?://([^/?#:]*)', 1), '^www\.', '')
               AS site,
           count(*) AS stories,
           coalesce(sum(score), 0)::BIGINT AS points,
           coalesce(sum(comments), 0)::BIGINT AS comments
    FROM stories
    GROUP BY site
)
SELECT site, row_number() OVER (ORDER BY points DESC, site)::INT AS rank, stories, points, comments
FROM sites
WHERE site <> ''
QUALIFY rank <= 20
