-- Each timed page view, once for each of the twelve sliding hours that hold it.
SELECT *, (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms
FROM (SELECT *, unnest(range(1, 13)) AS step FROM ${timed_views})
