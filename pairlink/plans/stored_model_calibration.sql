-- Per stored model, dataset and probability bin: pairs, mean probability, observed link rate.
WITH usable AS (
  SELECT dataset, CAST(verified AS DOUBLE) AS label, title_sim, artist_sim, album_sim
  FROM link_pairs
  WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim)
    AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
), scored AS (
  SELECT m.model_id, u.dataset, u.label,
         1.0 / (1.0 + exp(-(m.intercept + m.w_title * u.title_sim + m.w_artist * u.artist_sim + m.w_album * u.album_sim))) AS score
  FROM usable u, link_models m
)
SELECT model_id, dataset, CAST(least(greatest(floor(10.0 * score), 0), 9) AS INTEGER) AS bin,
       count(*) AS n, avg(score) AS mean_score, avg(label) AS link_rate
FROM scored GROUP BY ALL
