-- Page-load records with their UTC run_day.
SELECT capture_id, url, captured_at, CAST(ready_ms - started_ms AS BIGINT) AS navigation_time_taken,
       navigation.domain_lookup_end - navigation.domain_lookup_start AS dns_lookup_time,
       navigation.connect_end - navigation.connect_start AS tcp_connect_time,
       navigation.response_end - navigation.request_start AS request_response_time,
       navigation.dom_content_loaded_event_end - navigation.dom_content_loaded_event_start AS dom_content_loaded_time,
       navigation.load_event_end - navigation.load_event_start AS load_event_time,
       navigation.load_event_end - navigation.start_time AS total_load_time,
       CASE WHEN len(u) > 0 AND greatest(0.0, list_max(list_transform(u, lambda r: r.response_end))) <> 0
            THEN list_sum(list_transform(u, lambda r: r.response_end - r.start_time))
                 / greatest(0.0, list_max(list_transform(u, lambda r: r.response_end))) END AS speed_index,
       CAST(timezone('UTC', captured_at) AS DATE) AS run_day FROM (SELECT *, list_filter(resources, lambda r: r.start_time IS NOT NULL AND r.response_end IS NOT NULL) AS u FROM page_loads)
