WITH people AS (
    SELECT event_type, CASE WHEN fatality_age BETWEEN 0 AND 120 THEN fatality_age // 10 * 10 END AS age_band,
           fatality_sex, fatality_type, fatality_location AS place
    FROM latest_fatalities
    LEFT JOIN latest_events USING (event_id)
)
SELECT event_type, age_band, fatality_sex, count(*) AS deaths,
       count(*) FILTER (fatality_type = 'D') AS direct_deaths,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share_of_type,
       first(place ORDER BY alike DESC, place) FILTER (place IS NOT NULL) AS top_location
FROM (SELECT *, count(*) OVER (PARTITION BY event_type, age_band, fatality_sex, place) AS alike FROM people)
GROUP BY event_type, age_band, fatality_sex
