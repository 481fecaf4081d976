WITH $frame_fields
SELECT frame_id,
    coalesce(list(text ORDER BY field) FILTER (field IS NOT NULL), []) AS field_values,
    count(field)::INT AS field_count
FROM json_frames LEFT JOIN frame_fields USING (frame_id)
WHERE doc IS NOT NULL
GROUP BY frame_id
