SELECT window_end_ms,
       '时间：' || make_timestamp(window_end_ms * 1000) || '.0' || chr(10)
       || string_agg('No.' || rank || ': URL=' || url || ' 访问量=' || view_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 54) AS report
FROM ${hot_urls}
GROUP BY window_end_ms
