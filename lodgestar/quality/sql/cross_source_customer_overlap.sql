SELECT count(*) FILTER (in_hotel) AS hotel_keys, count(*) FILTER (in_gift) AS gift_keys,
       count(*) FILTER (in_hotel AND in_gift) AS shared_keys,
       hotel_keys - shared_keys AS hotel_only, gift_keys - shared_keys AS gift_only,
       if(hotel_keys > 0, 100 * shared_keys::DOUBLE / hotel_keys, 0) AS pct_of_hotel,
       if(gift_keys > 0, 100 * shared_keys::DOUBLE / gift_keys, 0) AS pct_of_gift,
       hotel_keys + gift_keys AS records_checked, 2 * shared_keys AS records_passed,
       hotel_only + gift_only AS records_failed
FROM name_keys
