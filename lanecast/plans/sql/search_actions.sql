-- uses: action_queue
SELECT search_id, q.*
FROM action_queue q
JOIN (VALUES
    (1, 'All', ''),
    (2, 'All', '  +10% '),
    (3, 'Scenario', 'COMBINED'),
    (4, 'Delivery Risk', 'high review'),
    (5, 'Demand Forecast', '/ tq'),
    (6, 'All', '.*')
) AS searches (search_id, wanted_lane, wanted_text)
    ON wanted_lane IN ('All', lane)
    AND contains(lower(concat_ws(' ', lane, title, risk_level, action)), lower(trim(wanted_text)))
