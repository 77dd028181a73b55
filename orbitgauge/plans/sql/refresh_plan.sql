WITH days AS (
    SELECT request_id, launch_id, window_start::DATE AS start_day, window_end::DATE AS end_day, force_regen
    FROM refresh_requests
), decided AS (
    SELECT * EXCLUDE (force_regen), CASE
        WHEN row_number() OVER queue = 1 THEN 'new'
        WHEN force_regen THEN 'forced'
        WHEN [start_day, end_day] != lag([start_day, end_day]) OVER queue THEN 'window_changed'
        ELSE 'reused' END AS action
    FROM days
    WINDOW queue AS (PARTITION BY launch_id ORDER BY request_id)
)
SELECT *, max(request_id) FILTER (action != 'reused') OVER (PARTITION BY launch_id ORDER BY request_id) AS served_by
FROM decided
