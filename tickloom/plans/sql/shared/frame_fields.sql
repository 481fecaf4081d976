$json_frames,
-- Every top-level key, with its value read as each type that it fits.
field_texts AS (
    SELECT frame_id, field, json_type(doc, '$."' || field || '"') AS kind,
        doc ->> ('$."' || field || '"') AS text
    FROM (SELECT frame_id, doc, unnest(json_keys(doc)) AS field FROM json_frames)
),
frame_fields AS (
    SELECT *,
        CASE WHEN kind = 'VARCHAR' THEN text END AS as_text,
        CASE WHEN regexp_full_match(text, '[+-]?\d+')
            THEN try_cast(text AS BIGINT) END AS as_integer,
        CASE WHEN regexp_full_match(text, '[-+.\deE]+') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS as_number,
        regexp_replace(text, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS with_seconds,
        CASE WHEN regexp_full_match(with_seconds, '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(with_seconds AS TIMESTAMPTZ))) END AS as_time
    FROM field_texts
)
