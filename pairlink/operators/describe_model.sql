-- Six terms per stored model.
SELECT model_id, model_name, 'intercept' AS term, intercept AS value FROM link_models
UNION ALL SELECT model_id, model_name, 'title_sim', w_title FROM link_models
UNION ALL SELECT model_id, model_name, 'artist_sim', w_artist FROM link_models
UNION ALL SELECT model_id, model_name, 'album_sim', w_album FROM link_models
UNION ALL SELECT model_id, model_name, 'threshold', threshold FROM link_models
UNION ALL SELECT model_id, model_name, 'sample_size', CAST(sample_size AS DOUBLE) FROM link_models
