, f AS (SELECT o.* FROM otb o JOIN anchors a ON a.property_id = o.property_id WHERE o.stay_date >= a.as_of)
SELECT property_id, stay_date, 'FIT' AS segment, fit_rooms AS rooms FROM f
UNION ALL SELECT property_id, stay_date, 'Group', group_rooms FROM f
