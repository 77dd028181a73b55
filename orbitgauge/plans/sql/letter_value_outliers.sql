-- uses: letter_values
SELECT name, measure, norad_cat_id, epoch, observed,
    if(observed < lower_value, 'low', 'high') AS side, if(observed < lower_value, lower_value, upper_value) AS fence
FROM boxed_observations
JOIN (FROM letter_values QUALIFY box = max(box) OVER (PARTITION BY name, measure)) USING (name, measure)
WHERE observed NOT BETWEEN lower_value AND upper_value
