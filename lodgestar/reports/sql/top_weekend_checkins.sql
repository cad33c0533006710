SELECT property_name, day_type, count(*) AS checkins
FROM recent_checkins
WHERE property_name IN (SELECT property_name FROM recent_checkins GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
GROUP BY ALL
