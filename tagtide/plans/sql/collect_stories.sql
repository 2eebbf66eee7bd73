SELECT * FROM listed_stories
