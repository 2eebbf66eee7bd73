SELECT variant, count,
       first(variant) OVER spellings AS usual,
       first(count) OVER spellings AS usual_count
FROM (
    SELECT variant, count(*) AS count
    FROM (SELECT unnest(tags) AS variant FROM articles)
    GROUP BY variant
)
WINDOW spellings AS (PARTITION BY lower(trim(variant, ' ')) ORDER BY count DESC, variant)
QUALIFY variant <> usual
