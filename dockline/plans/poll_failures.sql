-- The poller's attempts per feed by outcome.
SELECT producer_id, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 200 AND coalesce(length(body), 0) > 0) AS ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS http_errors,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       count(*) FILTER (WHERE http_status = 200 AND coalesce(length(body), 0) = 0) AS empty_bodies,
       count(*) FILTER (WHERE http_status = 200 AND content_length IS NULL) AS missing_length,
       min(requested_at) AS first_attempt, max(requested_at) AS last_attempt
FROM (SELECT DISTINCT * FROM http_polls) t GROUP BY producer_id
