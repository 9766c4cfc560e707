-- Every staged event record with its corrected times, toll and dollars.
WITH priced AS (
    SELECT *,
           [CASE WHEN regexp_full_match(amount, '([0-9]+\.?[0-9]*|\.[0-9]+)[KMB]?')
                 THEN try_cast(round(try_cast(rtrim(amount, 'KMB') AS DECIMAL(28, 9)) *
                               CASE right(amount, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000
                                                     WHEN 'B' THEN 1000000000 ELSE 1 END) AS BIGINT) END
            FOR amount IN [upper(damage_property_raw), upper(damage_crops_raw)]] AS dollars
    FROM staged_details
)
SELECT * EXCLUDE (dollars),
       CASE WHEN year(begin_date_time) >= 2050 AND begin_yearmonth // 100 IS DISTINCT FROM year(begin_date_time)
            THEN begin_date_time - INTERVAL 100 YEAR ELSE begin_date_time END AS begin_at,
       CASE WHEN year(end_date_time) >= 2050 AND end_yearmonth // 100 IS DISTINCT FROM year(end_date_time)
            THEN end_date_time - INTERVAL 100 YEAR ELSE end_date_time END AS end_at,
       coalesce(deaths_direct, 0)::BIGINT + coalesce(deaths_indirect, 0) AS deaths,
       coalesce(injuries_direct, 0)::BIGINT + coalesce(injuries_indirect, 0) AS injuries,
       dollars[1] AS property_dollars, dollars[2] AS crop_dollars,
       coalesce(dollars[1], 0) + coalesce(dollars[2], 0) AS damage
FROM priced
