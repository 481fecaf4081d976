WITH $decoded_frames,
tickers AS (
    SELECT frame_id, $tick_columns, bad_field_count,
        time IS NOT NULL AND regexp_matches(doc ->> 'time', '\.\d{7}') AS too_fine
    FROM decoded_frames WHERE type = 'ticker'
)
SELECT * EXCLUDE too_fine
    REPLACE (if(too_fine, NULL, time) AS time, bad_field_count + too_fine::INT AS bad_field_count)
FROM tickers
