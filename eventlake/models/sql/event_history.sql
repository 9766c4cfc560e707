WITH loads AS (
    SELECT DISTINCT event_id, etl_inserted_at AS valid_from FROM staged_details WHERE event_id IS NOT NULL
), in_force AS (
    SELECT valid_from, record.*
    FROM loads JOIN event_records AS record ON record.event_id = loads.event_id AND etl_inserted_at <= valid_from
    QUALIFY row_number() OVER (PARTITION BY loads.event_id, valid_from ORDER BY source_file DESC, line_no DESC) = 1
), cells AS (
    UNPIVOT (
        SELECT event_id, valid_from,
               coalesce('=' || replace(COLUMNS(* EXCLUDE (
                   event_id, valid_from, source_file, line_no, etl_inserted_at, begin_at, end_at, deaths, injuries,
                   property_dollars, crop_dollars, damage
               ))::VARCHAR || '$', '-0.0$', '0.0$'), 'null')
        FROM in_force
    ) ON COLUMNS(* EXCLUDE (event_id, valid_from)) INTO NAME column_name VALUE cell
), changes AS (
    SELECT event_id, valid_from, bool_and(earlier IS NULL) AS is_first,
           coalesce(list(column_name ORDER BY column_name) FILTER (cell <> earlier), []) AS changed_columns
    FROM (
        SELECT * REPLACE (regexp_replace(column_name, '_(hhmm|raw)$', '') AS column_name),
               lag(cell) OVER (PARTITION BY event_id, column_name ORDER BY valid_from) AS earlier
        FROM cells
    )
    GROUP BY event_id, valid_from
)
SELECT event_id, (row_number() OVER in_turn)::INT AS version, valid_from, lead(valid_from) OVER in_turn AS valid_to,
       source_file, state, event_type, deaths, injuries, damage, changed_columns
FROM in_force JOIN changes USING (event_id, valid_from)
WHERE is_first OR len(changed_columns) > 0
WINDOW in_turn AS (PARTITION BY event_id ORDER BY valid_from)
