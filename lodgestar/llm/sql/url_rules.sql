WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
addresses AS (
    SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest,
           split_part(split_part(rest, '#', 1), '?', 1) AS address, split_part(address, '/', 1) AS written
    FROM pages
),
parts AS (
    SELECT page_id, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(address, length(written) + 1) AS path
    FROM addresses
)
SELECT page_id, parts.host, parts.path,
       max_by(rules.host || rules.path, length(rules.host || rules.path)) AS rule,
       max_by(verdict, length(rules.host || rules.path)) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
GROUP BY ALL
