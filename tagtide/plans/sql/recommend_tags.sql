SELECT tag, neighbor, similarity, rank FROM recommendations
