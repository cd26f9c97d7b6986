-- Mean, sample standard deviation and range of each similarity per dataset and class.
WITH usable AS (
  SELECT dataset, CAST(verified AS DOUBLE) AS label, title_sim, artist_sim, album_sim
  FROM link_pairs WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim) AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
), long AS (
  SELECT dataset, label, 'title_sim' AS feature, title_sim AS x FROM usable
  UNION ALL SELECT dataset, label, 'artist_sim', artist_sim FROM usable
  UNION ALL SELECT dataset, label, 'album_sim', album_sim FROM usable
)
SELECT dataset, label, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM long
GROUP BY dataset, label, feature
