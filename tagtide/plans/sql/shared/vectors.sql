-- The usable vectors, with their unit-length form.
SELECT tag, vector, list_transform(vector, lambda x: if(norm = 0, 0, x / norm)) AS unit
FROM (
    SELECT *, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS norm
    FROM pretrained_vectors
    WHERE len(vector) = 50 AND len(list_filter(vector, lambda x: isfinite(x))) = 50
)
