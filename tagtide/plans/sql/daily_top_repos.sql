WITH leaders AS (
    SELECT day, repo, count(*) AS stars,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, repo)::INT AS rank
    FROM counted_stars
    GROUP BY day, repo
    QUALIFY rank <= 20
)
SELECT today.*, yesterday.rank AS previous_rank
FROM leaders today
LEFT JOIN leaders yesterday ON yesterday.repo = today.repo AND yesterday.day = today.day - 1
