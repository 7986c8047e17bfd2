SELECT f.request_id, f.site_id, f.submitted_at, a.first_received_at, a.last_received_at, a.deliveries
FROM first f JOIN (SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
                          count(*)::BIGINT AS deliveries FROM score_requests GROUP BY request_id) a USING (request_id)
