log_fields AS (
  SELECT line_no,
         CAST(least(len(p), 9) AS INTEGER) AS n_fields,
         p[1] AS date_text, p[2] AS city, p[3] AS venue, p[4] AS bands_text,
         p[5] AS canceled_text, p[6] AS boxoffice_text, p[7] AS presale_text, p[8] AS pattern,
         CASE WHEN len(p) >= 9 THEN array_to_string(p[9:], chr(9)) END AS note
  FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p FROM log_lines)
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '\d{1,2}\.\d{1,2}\.\d{4}') THEN CAST(try_strptime(date_text, '%d.%m.%Y') AS DATE)
         WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN venue = '' THEN '?' || city ELSE venue END AS venue_filled,
    CASE WHEN bands_text IS NULL OR bands_text = '' THEN NULL
         WHEN replace(bands_text, '"', '') = '' THEN ['']
         WHEN regexp_replace(replace(bands_text, '"', ''), '\s*,[\s,]*$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE regexp_split_to_array(regexp_replace(replace(bands_text, '"', ''), '\s*,[\s,]*$', ''), '\s*,\s*') END AS bands,
    coalesce(lower(canceled_text) = 'true', false) AS canceled,
    coalesce(regexp_full_match(boxoffice_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS box_ok,
    coalesce(regexp_full_match(presale_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS pre_ok
  FROM log_fields
),
checked AS (
  SELECT *,
    CASE WHEN box_ok THEN TRY_CAST(boxoffice_text AS DECIMAL(6,2)) END AS price_boxoffice,
    CASE WHEN pre_ok THEN TRY_CAST(presale_text AS DECIMAL(6,2)) END AS price_preselling,
    CASE
      WHEN n_fields < 8 THEN 'too few fields'
      WHEN d IS NULL THEN 'bad date'
      WHEN (boxoffice_text <> '' AND NOT box_ok) OR (presale_text <> '' AND NOT pre_ok) THEN 'bad price'
      WHEN (box_ok AND TRY_CAST(boxoffice_text AS DECIMAL(6,2)) IS NULL)
        OR (pre_ok AND TRY_CAST(presale_text AS DECIMAL(6,2)) IS NULL) THEN 'price overflow'
      WHEN length(city) > 255 OR length(venue_filled) > 255 OR length(pattern) > 16
        OR coalesce(list_bool_or(list_transform(bands, lambda x: length(x) > 255)), false) THEN 'too long'
      WHEN pattern <> '' AND NOT regexp_full_match(pattern, '(?i)(dd|mm|yyyy)([./ \-](dd|mm|yyyy))*') THEN 'bad pattern'
    END AS error
  FROM parsed
),
typed AS (
  SELECT line_no, d AS dateofconcert,
         CASE WHEN pattern <> '' THEN pattern ELSE 'dd.MM.yyyy' END AS dateformat,
         city, venue_filled AS venue, bands, canceled, price_boxoffice, price_preselling
  FROM checked WHERE error IS NULL
),
prefix AS (
  SELECT * FROM typed
  WHERE line_no < coalesce((SELECT min(line_no) FROM checked WHERE error IS NOT NULL), 9223372036854775807)
)
