-- The wind rows an append adds: one per new record, NULL readings included.
WITH new AS ({ingested_rows})
SELECT wind_id, record_id, wind_speed, wind_deg FROM new
