WITH $lead_matches
SELECT * FROM lead_matches
