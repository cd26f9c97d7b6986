-- The stored pair table pooled with the pairs loaded from delivered files.
WITH lines_ AS (
  SELECT file_name, received_at, line_no, line, regexp_replace(line, '\r$', '') AS clean FROM pair_lines
), headers AS (
  SELECT file_name, received_at,
         list_transform(string_split(regexp_replace(clean, '^\x{FEFF}', ''), ';'), lambda x: trim(x)) AS header
  FROM lines_ WHERE line_no = 1
), body AS (
  SELECT l.file_name, l.received_at, l.line_no, l.line, string_split(l.clean, ';') AS fields, h.header
  FROM lines_ l JOIN headers h ON h.file_name = l.file_name AND h.received_at = l.received_at
  WHERE l.line_no > 1 AND trim(l.clean) <> ''
), fielded AS (
  SELECT *,
         CASE WHEN list_position(header, 'left_id') > 0 THEN trim(fields[list_position(header, 'left_id')]) END AS f_left,
         CASE WHEN list_position(header, 'right_id') > 0 THEN trim(fields[list_position(header, 'right_id')]) END AS f_right,
         CASE WHEN list_position(header, 'verified') > 0 THEN trim(fields[list_position(header, 'verified')]) END AS f_ver,
         CASE WHEN list_position(header, 'title-title') > 0 THEN trim(fields[list_position(header, 'title-title')]) END AS f_title,
         CASE WHEN list_position(header, 'artist-artist') > 0 THEN trim(fields[list_position(header, 'artist-artist')]) END AS f_artist,
         CASE WHEN list_position(header, 'album-album') > 0 THEN trim(fields[list_position(header, 'album-album')]) END AS f_album
  FROM body
), parsed AS (
  SELECT file_name, received_at,
         CASE WHEN starts_with(file_name, 'pairs_') THEN substring(file_name, 7, 3) END AS dataset,
         line_no AS row_order,
         CASE WHEN regexp_full_match(f_left, '[0-9]+') THEN TRY_CAST(f_left AS BIGINT) END AS left_id,
         CASE WHEN regexp_full_match(f_right, '[0-9]+') THEN TRY_CAST(f_right AS BIGINT) END AS right_id,
         CASE WHEN lower(f_ver) IN ('true', '1') THEN true WHEN lower(f_ver) IN ('false', '0') THEN false END AS verified,
         CASE WHEN regexp_full_match(f_title, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_title AS DOUBLE)
              WHEN f_title = 'NaN' THEN 'NaN'::DOUBLE END AS title_sim,
         CASE WHEN regexp_full_match(f_artist, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_artist AS DOUBLE)
              WHEN f_artist = 'NaN' THEN 'NaN'::DOUBLE END AS artist_sim,
         CASE WHEN regexp_full_match(f_album, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_album AS DOUBLE)
              WHEN f_album = 'NaN' THEN 'NaN'::DOUBLE END AS album_sim,
         len(fields) AS n_fields, len(header) AS n_header, line
  FROM fielded
), firsts AS (
  SELECT file_name, min(received_at) AS received_at FROM pair_lines GROUP BY file_name
), classified AS (
  SELECT p.*, CASE WHEN n_fields <> n_header THEN 'field_count'
                   WHEN left_id IS NULL OR right_id IS NULL THEN 'bad_id' END AS reason
  FROM parsed p JOIN firsts f ON f.file_name = p.file_name AND f.received_at = p.received_at
)
SELECT 'table' AS origin, dataset, row_order, left_id, right_id, verified, title_sim, artist_sim, album_sim
FROM link_pairs
UNION ALL
SELECT 'files', dataset, row_order, left_id, right_id, verified, title_sim, artist_sim, album_sim
FROM classified WHERE reason IS NULL
