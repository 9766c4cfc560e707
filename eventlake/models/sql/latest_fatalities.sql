-- The current record of each death.
SELECT *
FROM staged_fatalities
WHERE fatality_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fatality_id ORDER BY source_file DESC, line_no DESC) = 1
