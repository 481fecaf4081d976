WITH $frame_fields
SELECT frame_id, field, text AS field_value FROM frame_fields
