$frame_fields,
-- Typed frames, the reason to reject any, and each trade's first valid frame.
typed_fields AS (
    SELECT frame_id,
        max(as_integer) FILTER (field = 'sequence') AS sequence,
        max(as_number) FILTER (field = 'price') AS price,
        max(as_number) FILTER (field = 'open_24h') AS open_24h,
        max(as_number) FILTER (field = 'volume_24h') AS volume_24h,
        max(as_number) FILTER (field = 'low_24h') AS low_24h,
        max(as_number) FILTER (field = 'high_24h') AS high_24h,
        max(as_number) FILTER (field = 'volume_30d') AS volume_30d,
        max(as_number) FILTER (field = 'best_bid') AS best_bid,
        max(as_number) FILTER (field = 'best_ask') AS best_ask,
        max(as_text) FILTER (field = 'side') AS side,
        max(as_time) FILTER (field = 'time') AS time,
        max(as_integer) FILTER (field = 'trade_id') AS trade_id,
        max(as_number) FILTER (field = 'last_size') AS last_size,
        max(as_integer) FILTER (field = 'last_trade_id') AS last_trade_id,
        count(*) FILTER (text IS NOT NULL AND CASE
            WHEN field IN ('product_id', 'side') THEN as_text IS NULL
            WHEN field IN ('sequence', 'trade_id') THEN as_integer IS NULL
            WHEN field = 'time' THEN as_time IS NULL
            WHEN field IN ('price', 'open_24h', 'volume_24h', 'low_24h', 'high_24h', 'volume_30d',
                           'best_bid', 'best_ask', 'last_size') THEN as_number IS NULL
        END)::INT AS bad_field_count
    FROM frame_fields
    GROUP BY frame_id
),
decoded_frames AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 'type') IS NULL THEN 'missing_type'
        WHEN type IS DISTINCT FROM 'ticker' THEN NULL
        WHEN bad_field_count > 0 THEN 'bad_value'
        WHEN product_id IS NULL OR trade_id IS NULL THEN 'missing_key'
        WHEN length(product_id) > 10 OR length(side) > 10 THEN 'too_long'
    END AS reason
    FROM json_frames LEFT JOIN typed_fields USING (frame_id)
),
valid_frames AS (
    SELECT * FROM decoded_frames WHERE type = 'ticker' AND reason IS NULL
),
ingested AS (
    SELECT * FROM valid_frames
    QUALIFY frame_id = min(frame_id) OVER (PARTITION BY product_id, trade_id)
)
