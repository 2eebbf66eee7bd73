WITH mentions AS (SELECT DISTINCT id, tag FROM holdings),
means AS (
    SELECT id, max(known)::INT AS known_tags, list(mean ORDER BY position) AS vector
    FROM (
        SELECT id, position, avg(value) AS mean, count(*) AS known
        FROM (
            SELECT id, generate_subscripts(vector, 1) AS position, unnest(vector) AS value
            FROM mentions
            JOIN vectors USING (tag)
        )
        GROUP BY id, position
    )
    GROUP BY id
),
candidates AS (SELECT tag, unit FROM ranking JOIN vectors USING (tag) WHERE rank <= 100)
SELECT id, known_tags, tag AS suggestion,
       coalesce(
           list_dot_product(vector, unit) / nullif(sqrt(list_dot_product(vector, vector)), 0), 0
       ) AS similarity
FROM (SELECT * FROM means, candidates) ANTI JOIN mentions USING (id, tag)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, tag) = 1
