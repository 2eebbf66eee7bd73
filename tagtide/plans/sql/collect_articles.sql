SELECT id, title, tags, reactions, comments, published_at, url FROM listed_articles WHERE counted
