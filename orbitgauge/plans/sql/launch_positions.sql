-- Each listed launch with its first and last place in the list.
SELECT launch_id, min(list_position) AS first_position, max(list_position) AS last_position
FROM launch_list
WHERE launch_id IS NOT NULL
GROUP BY ALL
