WITH matches AS (
    SELECT g.record_id AS doc_id, h.id AS customer_id, 1 AS preference, 'email' AS match_type
    FROM gift_people g JOIN hotel_people h USING (email)
    WHERE contains(email, '@')
    UNION ALL
    SELECT doc_id, customer_id, if(mine = theirs, 2, 3), if(mine = theirs, 'name', 'near_name')
    FROM (
        SELECT g.record_id AS doc_id, h.id AS customer_id,
               g.first_name || ' ' || g.last_name AS mine, h.first_name || ' ' || h.last_name AS theirs
        FROM gift_people g JOIN hotel_people h USING (state)
        WHERE g.is_named AND h.is_named
    )
    -- Near names have equal beginnings, and equal ends once one or both skip a code point.
    WHERE levenshtein(mine, theirs) <= 4 AND list_bool_or([
        left(mine, n) = left(theirs, n) AND (
            substr(mine, n + 2) IN (substr(theirs, n + 1), substr(theirs, n + 2))
            OR substr(mine, n + 1) = substr(theirs, n + 2)
        ) FOR n IN range(length(mine) + 1)
    ])
)
SELECT doc_id, coalesce(match_type, 'none') AS match_type, min(customer_id) AS customer_id,
       count(customer_id) AS candidates
FROM gift_customers
LEFT JOIN (SELECT * FROM matches QUALIFY preference = min(preference) OVER (PARTITION BY doc_id)) USING (doc_id)
GROUP BY ALL
