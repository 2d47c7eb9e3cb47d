-- Places created by onboarding, from the first valid request of each new name.
WITH req AS (
  SELECT seq, nullif(coalesce(CASE WHEN regexp_full_match(substation, '[+-]?[0-9]+') THEN TRY_CAST(substation AS INTEGER) END, 0), 0) AS substation, nullif(eic, '') AS eic, name,
         nullif(model, '') AS model, nullif(coalesce(CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END, 0), 0) AS year, serial,
         coalesce(CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN TRY_CAST(digits AS INTEGER) END, 0) AS digits, coalesce(CASE WHEN regexp_full_match(ratio, '[+-]?[0-9]+') THEN TRY_CAST(ratio AS INTEGER) END, 0) AS ratio,
         list_filter(list_transform(list_filter(string_split(first_kwh, ' '), lambda x: regexp_full_match(x, '[+-]?[0-9]+')),
                     lambda x: TRY_CAST(x AS BIGINT)), lambda v: v IS NOT NULL) AS first_kwh
  FROM onboarding_feed
),
known AS (SELECT DISTINCT name FROM places WHERE name IS NOT NULL),
base AS (
  SELECT r.*, list_filter([
      CASE WHEN name IS NULL THEN 'name_null' END,
      CASE WHEN trim(name, ' ') = '' THEN 'name_empty' END,
      CASE WHEN length(name) > 24 THEN 'name_too_long' END,
      CASE WHEN length(model) > 24 THEN 'model_too_long' END,
      CASE WHEN length(serial) > 24 THEN 'serial_too_long' END,
      CASE WHEN serial IS NULL THEN 'serial_null' END,
      CASE WHEN year NOT BETWEEN 1000 AND 9999 THEN 'year_not_valid' END,
      CASE WHEN digits IS NULL OR digits NOT BETWEEN 1 AND 8 THEN 'digits_not_valid' END,
      CASE WHEN ratio IS NULL OR ratio <= 0 THEN 'ratio_not_valid' END,
      CASE WHEN len(first_kwh) = 0 THEN 'no_first_kwh' END,
      CASE WHEN len(first_kwh) > 3 THEN 'zone_not_valid' END,
      CASE WHEN list_bool_or(list_transform(first_kwh, lambda v: v < 0)) THEN 'kwh_not_valid' END
    ], lambda x: x IS NOT NULL) AS base_rules,
    coalesce(eic IS NOT NULL AND length(eic) <> 16, false) AS eic_bad,
    r.name NOT IN (SELECT name FROM known) OR r.name IS NULL AS new_name
  FROM req r
),
creators AS (
  SELECT name, min(seq) AS creator_seq FROM base
  WHERE new_name AND len(base_rules) = 0 AND NOT eic_bad AND name IS NOT NULL GROUP BY name
),
reviewed AS (
  SELECT b.*, CASE WHEN b.new_name AND (c.creator_seq IS NULL OR b.seq <= c.creator_seq) AND b.eic_bad
                   THEN list_append(b.base_rules, 'eic_not_valid') ELSE b.base_rules END AS broken
  FROM base b LEFT JOIN creators c ON c.name = b.name
),
valid AS (SELECT * FROM reviewed WHERE len(broken) = 0),
new_places AS (
  SELECT (SELECT coalesce(max(place_id), 0) FROM places) + row_number() OVER (ORDER BY seq) AS place_id,
         substation, eic, name, seq
  FROM (SELECT name, arg_min({'seq': seq, 'substation': substation, 'eic': eic}, seq) AS f FROM valid WHERE new_name GROUP BY name) t,
       LATERAL (SELECT f.seq AS seq, f.substation AS substation, f.eic AS eic)
),
name_place AS (
  SELECT name, min(place_id) AS place_id FROM (SELECT place_id, name FROM places UNION ALL SELECT place_id, name FROM new_places)
  WHERE name IS NOT NULL GROUP BY name
),
new_meters AS (
  SELECT v.seq, (SELECT coalesce(max(meter_id), 0) FROM meters) + row_number() OVER (ORDER BY v.seq) AS meter_id,
         np.place_id, v.name, v.first_kwh
  FROM valid v JOIN name_place np ON np.name = v.name
)
SELECT place_id, substation, eic, name, seq FROM new_places
