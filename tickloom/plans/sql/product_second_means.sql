WITH $rebased_seconds
SELECT * FROM seconds
