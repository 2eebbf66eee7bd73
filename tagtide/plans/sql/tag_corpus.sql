SELECT id, clean_tags FROM corpus
