-- The valid requests that are not for static files, with their page.
SELECT * FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS page FROM ${valid_requests})
WHERE NOT regexp_matches(lower(page), '\.(css|js|ico|png|jpg)$')
