SELECT id, title, score, time, appended_at, count(*) OVER (PARTITION BY id) AS messages
FROM messages
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY appended_at DESC, msg_partition DESC, msg_offset DESC
) = 1
