WITH steps AS (
    SELECT source_file,
           lag(source_file) OVER (PARTITION BY regexp_replace(source_file, '_c[0-9]{8}', '')
                                  ORDER BY source_file) AS previous_file
    FROM (SELECT DISTINCT source_file FROM raw_details WHERE regexp_matches(source_file, '_c[0-9]{8}'))
    QUALIFY previous_file IS NOT NULL
), records AS (
    SELECT source_file, event_id, damage,
           row(*COLUMNS(* EXCLUDE (source_file, line_no, etl_inserted_at))) AS content
    FROM event_records
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, event_id ORDER BY line_no DESC) = 1
), compared AS (
    SELECT source_file, n.damage AS new_damage, o.damage AS old_damage,
           n.content IS NOT DISTINCT FROM o.content AS same
    FROM records n
    FULL JOIN (SELECT s.source_file, event_id, damage, content
               FROM steps s JOIN records r ON r.source_file = s.previous_file) o USING (source_file, event_id)
)
SELECT source_file, previous_file,
       count(new_damage) FILTER (old_damage IS NULL) AS added,
       count(old_damage) FILTER (new_damage IS NULL) AS withdrawn,
       count(new_damage - old_damage) FILTER (NOT same) AS changed,
       count(*) FILTER (same) AS unchanged,
       (coalesce(sum(new_damage), 0) - coalesce(sum(old_damage), 0))::BIGINT AS damage_change
FROM steps
LEFT JOIN compared USING (source_file)
GROUP BY ALL
