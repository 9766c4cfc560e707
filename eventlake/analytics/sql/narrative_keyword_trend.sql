SELECT state, decade, keyword, count(*) AS narrated_events,
       count(*) FILTER (list_contains(words, upper(keyword))) AS mentioning_events,
       mentioning_events / narrated_events AS share
FROM (SELECT state, decade, unnest(['road', 'roof', 'power']) AS keyword,
             [upper(word) FOR word IN
              regexp_extract_all(concat_ws(' ', event_narrative, episode_narrative), '[A-Za-z]+')] AS words
      FROM latest_events
      WHERE state IS NOT NULL AND begin_at IS NOT NULL AND coalesce(event_narrative, episode_narrative) IS NOT NULL)
GROUP BY state, decade, keyword
