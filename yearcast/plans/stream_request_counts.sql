SELECT to_timestamp(floor(epoch_us(requested_at) / 3600000000) * 3600) AS window_start, model_id,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (WHERE received_at > requested_at + INTERVAL 1 HOUR) AS n_late
FROM score_requests
GROUP BY 1, 2
