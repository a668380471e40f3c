SELECT o.property_id, o.stay_date, o.occ_pct, o.adr, o.total_rooms, o.weekday_label
FROM otb o JOIN anchors a ON a.property_id = o.property_id WHERE o.stay_date >= a.as_of AND o.occ_pct > 80
