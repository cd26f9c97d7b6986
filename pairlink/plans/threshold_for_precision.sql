-- Per stored model and dataset: the smallest threshold with link precision >= 0.9, where a pair is
-- a link when its probability is above the threshold; nulls where none reaches it.
WITH usable AS (
  SELECT dataset, CAST(verified AS DOUBLE) AS label, title_sim, artist_sim, album_sim
  FROM link_pairs
  WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim)
    AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
), scored AS (
  SELECT m.model_id, u.dataset, u.label,
         1.0 / (1.0 + exp(-(m.intercept + m.w_title * u.title_sim + m.w_artist * u.artist_sim + m.w_album * u.album_sim))) AS s
  FROM usable u, link_models m
), per_score AS (
  SELECT model_id, dataset, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model_id, dataset) AS P
  FROM per_score
  WINDOW w AS (PARTITION BY model_id, dataset ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), above AS (
  SELECT model_id, dataset, s AS threshold, P, cum_pos - pos AS links, cum_pos - pos + cum_neg - neg AS predicted FROM cum
), ok AS (
  SELECT model_id, dataset, min(threshold) AS threshold FROM above
  WHERE predicted > 0 AND CAST(links AS DOUBLE) / predicted >= 0.9 GROUP BY ALL
)
SELECT g.model_id, g.dataset, a.threshold, CAST(a.links AS DOUBLE) / a.predicted AS precision,
       CAST(a.links AS DOUBLE) / a.P AS recall
FROM (SELECT DISTINCT model_id, dataset FROM above) g
LEFT JOIN ok USING (model_id, dataset)
LEFT JOIN above a ON a.model_id = g.model_id AND a.dataset = g.dataset AND a.threshold = ok.threshold
