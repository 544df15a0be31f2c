SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start, entity,
       count(*) AS responses,
       count(*) FILTER (http_status = 200) AS succeeded,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IN (400, 404)) AS not_found,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       responses - succeeded - rate_limited - not_found - timeouts AS other_errors,
       count(*) FILTER (attempt > 1) AS retries
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY hour_start, entity
