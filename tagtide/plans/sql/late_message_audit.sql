WITH lags AS (
    SELECT msg_partition,
           max(time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - time AS lag
    FROM messages
    WHERE time IS NOT NULL
)
SELECT msg_partition, allowance_s, count(*) AS messages,
       count(*) FILTER (lag > allowance_s) AS late, max(lag) AS max_lag_s
FROM (SELECT *, unnest([0, 60, 3600, 86400]) AS allowance_s FROM lags)
GROUP BY msg_partition, allowance_s
