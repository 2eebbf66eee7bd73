SELECT tag, count(*) AS articles,
       coalesce(sum(h.reactions), 0)::BIGINT AS reactions,
       coalesce(sum(h.comments), 0)::BIGINT AS comments,
       avg(h.reactions) AS mean_reactions,
       median(h.reactions::DOUBLE) AS median_reactions
FROM holdings h
GROUP BY tag
