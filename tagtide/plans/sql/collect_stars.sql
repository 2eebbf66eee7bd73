SELECT type, repo, created_at FROM archive WHERE recent AND type = 'WatchEvent'
