-- Hourly counts per client by send time, each on-time request once.
WITH firsts AS (
  SELECT request_id, arg_min(client_id, received_at) AS client_id, arg_min(sent_at, received_at) AS sent_at, min(received_at) AS received_at
  FROM score_requests GROUP BY request_id
)
SELECT client_id, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS window_start, count(*) AS requests FROM firsts WHERE received_at < sent_at + INTERVAL 24 HOUR GROUP BY 1, 2
