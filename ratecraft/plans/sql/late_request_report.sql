-- Late first arrivals per client and send day.
WITH firsts AS (
  SELECT request_id, arg_min(client_id, received_at) AS client_id, arg_min(sent_at, received_at) AS sent_at, min(received_at) AS received_at
  FROM score_requests GROUP BY request_id
),
d AS (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS delay FROM firsts)
SELECT client_id, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS sent_date, count(*) AS requests, count(*) FILTER (WHERE delay >= 3600) AS late, CAST(max(delay) AS DOUBLE) AS max_delay_seconds FROM d GROUP BY 1, 2
