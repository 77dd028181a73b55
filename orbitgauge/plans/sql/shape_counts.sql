-- uses: drag_study
SELECT shape, count(name) AS satellites
FROM unnest([
    'Box', 'Box + 1 Ant', 'Box + 1 Pan', 'Box + 1 Pan + 1 Dish + 1 Rod', 'Box + 1 Rod', 'Box + 2 Ant', 'Box + 2 Pan',
    'Box + 2 Pan + 1 Dish', 'Box + 4 Pan', 'Hex Cyl + 3 Pan']) listed(shape)
LEFT JOIN (SELECT name, max(shape) AS shape FROM drag_study GROUP BY name) USING (shape)
GROUP BY ALL
