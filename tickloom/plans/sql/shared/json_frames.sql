-- Every frame; doc is null unless the frame is a JSON object.
frame_documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{')
        THEN value::JSON END AS doc
    FROM feed_frames
),
json_frames AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> 'type' END AS type,
        CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR'
            THEN doc ->> 'product_id' END AS product_id
    FROM frame_documents
)
