-- Latest submission per month, meter and zone.
SELECT rdate, meter_id, zone, w.seq, w.received_at, w.cur_kwh, w.annotation FROM (
  SELECT rdate, meter_id, zone, arg_max({'seq': seq, 'received_at': received_at, 'cur_kwh': cur_kwh, 'annotation': annotation}, seq) AS w
  FROM submissions WHERE meter_id IS NOT NULL AND zone IS NOT NULL GROUP BY rdate, meter_id, zone)
