-- Speed index of every capture.
SELECT capture_id, CASE WHEN len(u) > 0 AND greatest(0.0, list_max(list_transform(u, lambda r: r.response_end))) <> 0
            THEN list_sum(list_transform(u, lambda r: r.response_end - r.start_time))
                 / greatest(0.0, list_max(list_transform(u, lambda r: r.response_end))) END AS speed_index FROM (SELECT *, list_filter(resources, lambda r: r.start_time IS NOT NULL AND r.response_end IS NOT NULL) AS u FROM page_loads)
