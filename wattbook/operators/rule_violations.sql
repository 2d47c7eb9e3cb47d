-- Every breach of a named or NOT NULL rule.
SELECT DISTINCT table_name, key, rule FROM (
  SELECT 'places' AS table_name, coalesce(CAST(place_id AS VARCHAR), 'NULL') AS key, unnest(list_filter([
    CASE WHEN length(eic) <> 16 THEN 'eic_not_valid' END,
    CASE WHEN trim(name, ' ') = '' THEN 'name_empty' END,
    CASE WHEN length(name) > 24 THEN 'name_too_long' END,
    CASE WHEN name IS NULL THEN 'name_null' END], lambda x: x IS NOT NULL)) AS rule FROM places
  UNION ALL
  SELECT 'meters', coalesce(CAST(meter_id AS VARCHAR), 'NULL'), unnest(list_filter([
    CASE WHEN length(model) > 24 THEN 'model_too_long' END,
    CASE WHEN length(serial) > 24 THEN 'serial_too_long' END,
    CASE WHEN year NOT BETWEEN 1000 AND 9999 THEN 'year_not_valid' END,
    CASE WHEN digits NOT BETWEEN 1 AND 8 THEN 'digits_not_valid' END,
    CASE WHEN ratio <= 0 THEN 'ratio_not_valid' END,
    CASE WHEN place_id IS NULL THEN 'place_id_null' END,
    CASE WHEN active IS NULL THEN 'active_null' END,
    CASE WHEN serial IS NULL THEN 'serial_null' END,
    CASE WHEN digits IS NULL THEN 'digits_null' END,
    CASE WHEN ratio IS NULL THEN 'ratio_null' END], lambda x: x IS NOT NULL)) FROM meters
  UNION ALL
  SELECT 'readings', concat_ws('/', coalesce(strftime(rdate, '%Y-%m-%d'), 'NULL'), coalesce(CAST(meter_id AS VARCHAR), 'NULL'), coalesce(CAST(zone AS VARCHAR), 'NULL')), unnest(list_filter([
    CASE WHEN day(rdate) <> 1 THEN 'wrong_day_in_date' END,
    CASE WHEN zone NOT BETWEEN 1 AND 3 THEN 'zone_not_valid' END,
    CASE WHEN kwh < 0 THEN 'kwh_not_valid' END,
    CASE WHEN length(annotation) > 32 THEN 'annotation_too_long' END,
    CASE WHEN rdate IS NULL THEN 'rdate_null' END,
    CASE WHEN meter_id IS NULL THEN 'meter_id_null' END,
    CASE WHEN zone IS NULL THEN 'zone_null' END,
    CASE WHEN kwh IS NULL THEN 'kwh_null' END], lambda x: x IS NOT NULL)) FROM readings
)
