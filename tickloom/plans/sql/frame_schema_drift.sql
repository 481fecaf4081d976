WITH $frame_fields,
typed_frames AS (
    SELECT frame_id, type, received_at, count(*) OVER (PARTITION BY type) AS type_count
    FROM json_frames WHERE type IS NOT NULL
)
SELECT type AS frame_type, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_kind,
    count(*) AS frame_count, count(*) / max(type_count) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM typed_frames JOIN frame_fields USING (frame_id)
GROUP BY ALL
