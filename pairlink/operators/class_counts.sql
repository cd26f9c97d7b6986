-- Complete pairs, links and non-links per dataset and for all datasets pooled.
SELECT coalesce(dataset, 'all') AS dataset,
       count(*) AS pairs,
       count(*) FILTER (WHERE verified) AS links,
       count(*) FILTER (WHERE NOT verified) AS non_links
FROM link_pairs
WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim) AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
GROUP BY ROLLUP (dataset)
