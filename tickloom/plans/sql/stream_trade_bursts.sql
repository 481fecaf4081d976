WITH $bursts
SELECT * FROM bursts
