SELECT site_id, date_trunc('hour', submitted_at) AS hour_start, count(DISTINCT request_id)::BIGINT AS requests
FROM score_requests GROUP BY ALL
