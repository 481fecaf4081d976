WITH $subscriptions
SELECT * FROM subscriptions
