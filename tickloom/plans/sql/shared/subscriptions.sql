-- The channels and products that each connection asked for.
request_documents AS MATERIALIZED (
    SELECT connection_id, CASE WHEN json_valid(request) THEN request::JSON END AS body
    FROM feed_requests
),
channel_entries AS (
    SELECT connection_id, body, unnest(json_extract(body, '$.channels[*]')) AS entry
    FROM request_documents
    WHERE (body ->> 'type') = 'subscribe'
),
asked AS (
    SELECT connection_id,
        CASE json_type(entry) WHEN 'VARCHAR' THEN entry ->> '$'
            ELSE entry ->> 'name' END AS channel,
        unnest(json_extract_string(
            CASE WHEN (entry ->> 'product_ids') IS NULL THEN body ELSE entry END, '$.product_ids[*]'
        )) AS product_id
    FROM channel_entries
),
subscriptions AS (
    SELECT DISTINCT * FROM asked WHERE channel IS NOT NULL AND product_id IS NOT NULL
)
