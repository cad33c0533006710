SELECT *
FROM (SELECT year(day)::INT AS year, lower(strftime(day, '%b')) AS month FROM recent_checkins)
PIVOT (
    count(*) FOR month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
    GROUP BY year
)
