SELECT o.property_id, o.stay_date, o.weekday_label, o.fit_rooms, o.group_rooms, o.total_rooms, o.occ_pct, o.adr,
       o.revpar, o.total_revenue
FROM otb o JOIN anchors a ON a.property_id = o.property_id WHERE o.stay_date >= a.as_of
