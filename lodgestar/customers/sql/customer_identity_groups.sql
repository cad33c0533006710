WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY source DESC, record_id) AS node FROM people
),
links AS (
    SELECT a.node, b.node AS other FROM records a JOIN records b USING (email) WHERE contains(email, '@')
    UNION SELECT a.node, b.node FROM records a JOIN records b USING (name_key) WHERE a.is_named
),
reach(origin, node) AS (
    SELECT node, node FROM records
    UNION SELECT origin, other FROM reach JOIN links USING (node)
)
SELECT r.source, r.record_id, head.source AS group_source, head.record_id AS group_record_id, group_size
FROM (SELECT origin, min(node) AS first_node, count(*) AS group_size FROM reach GROUP BY origin)
JOIN records r ON r.node = origin
JOIN records head ON head.node = first_node
