-- Onboarding form text typed into requests.
WITH req AS (
  SELECT seq, nullif(coalesce(CASE WHEN regexp_full_match(substation, '[+-]?[0-9]+') THEN TRY_CAST(substation AS INTEGER) END, 0), 0) AS substation, nullif(eic, '') AS eic, name,
         nullif(model, '') AS model, nullif(coalesce(CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END, 0), 0) AS year, serial,
         coalesce(CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN TRY_CAST(digits AS INTEGER) END, 0) AS digits, coalesce(CASE WHEN regexp_full_match(ratio, '[+-]?[0-9]+') THEN TRY_CAST(ratio AS INTEGER) END, 0) AS ratio,
         list_filter(list_transform(list_filter(string_split(first_kwh, ' '), lambda x: regexp_full_match(x, '[+-]?[0-9]+')),
                     lambda x: TRY_CAST(x AS BIGINT)), lambda v: v IS NOT NULL) AS first_kwh
  FROM onboarding_feed
)
SELECT * FROM req
