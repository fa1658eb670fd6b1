WITH spans AS (
    SELECT ip, count(*) OVER (PARTITION BY ip ORDER BY ts_s RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS in_span
    FROM ${valid_requests}
), pages AS (
    SELECT ip, count(*) AS page_requests, count(DISTINCT page) AS pages FROM ${page_requests} GROUP BY ip
)
SELECT ip, requests, requests - coalesce(page_requests, 0) AS static_requests, coalesce(pages, 0) AS distinct_pages,
       peak_requests, peak_requests >= 10 AND distinct_pages >= 30 AND static_requests * 20 < requests AS is_crawler
FROM (SELECT ip, count(*) AS requests, max(in_span) AS peak_requests FROM spans GROUP BY ip) LEFT JOIN pages USING (ip)
