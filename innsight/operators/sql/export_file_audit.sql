SELECT file_id, property_id, kind, is_text, reason IS NULL AS accepted, reason FROM audited
