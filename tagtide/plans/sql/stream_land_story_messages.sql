SELECT id, title, score, time FROM messages
