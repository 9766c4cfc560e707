SELECT source_file, line_no, event_id, property_dollars, crop_dollars, damage,
       (damage_property_raw IS NOT NULL AND property_dollars IS NULL)
           OR (damage_crops_raw IS NOT NULL AND crop_dollars IS NULL) AS unreadable
FROM event_records
