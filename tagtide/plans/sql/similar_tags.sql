SELECT tag, neighbor, similarity, rank
FROM closest
WHERE rank <= 8 AND tag IN ('react', 'typescript', 'docker', 'python', 'node', 'aws')
