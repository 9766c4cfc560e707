WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY state_fips, cz_type, cz_fips, decade, cz_name) AS namesakes
    FROM latest_events
    WHERE state_fips IS NOT NULL AND cz_type IS NOT NULL AND cz_fips IS NOT NULL AND decade IS NOT NULL
), totals AS (
    SELECT state_fips, cz_type, cz_fips, decade,
           first(cz_name ORDER BY namesakes DESC, cz_name) FILTER (cz_name IS NOT NULL) AS cz_name,
           count(*) AS events, sum(deaths)::BIGINT AS deaths, sum(damage)::BIGINT AS damage
    FROM named
    GROUP BY state_fips, cz_type, cz_fips, decade
)
SELECT *, (1 + 5 * (rank() OVER (PARTITION BY decade ORDER BY damage) - 1)
                 // count(*) OVER (PARTITION BY decade))::INT AS damage_class
FROM totals
