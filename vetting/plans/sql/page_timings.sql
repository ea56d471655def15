-- Phase durations of every capture.
SELECT capture_id, CAST(ready_ms - started_ms AS BIGINT) AS navigation_time_taken,
       navigation.domain_lookup_end - navigation.domain_lookup_start AS dns_lookup_time,
       navigation.connect_end - navigation.connect_start AS tcp_connect_time,
       navigation.response_end - navigation.request_start AS request_response_time,
       navigation.dom_content_loaded_event_end - navigation.dom_content_loaded_event_start AS dom_content_loaded_time,
       navigation.load_event_end - navigation.load_event_start AS load_event_time,
       navigation.load_event_end - navigation.start_time AS total_load_time FROM page_loads
