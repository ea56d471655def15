-- Captures and load times per UTC day and dashboard url.
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS run_day, url, count(*) AS captures,
       count(*) FILTER (WHERE t > 0) AS finished_captures,
       avg(t) FILTER (WHERE t > 0) AS mean_total_load_ms, max(t) FILTER (WHERE t > 0) AS max_total_load_ms
FROM (SELECT captured_at, url, navigation.load_event_end - navigation.start_time AS t FROM page_loads)
GROUP BY 1, 2
