SELECT rank() OVER (ORDER BY entry.amenity_id) AS amenity_key, entry.amenity_id AS amenity_id,
       entry.display_name AS amenity_name, entry.amenity_code AS amenity_key_code,
       entry.group_key AS group_key, entry.group_display_name AS group_display_name
FROM (
    SELECT entry FROM amenity_entries WHERE entry.amenity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry.amenity_id ORDER BY property_id, entry_no) = 1
)
