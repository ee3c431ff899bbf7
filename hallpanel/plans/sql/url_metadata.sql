-- Zero-padded date and upper-case hall slug of each distinct day-page url.
SELECT url,
  CASE WHEN regexp_matches(url, 'https://slotdata\.example/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/') THEN TRY_CAST(regexp_extract(url, 'https://slotdata\.example/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/', 1) || '-'
    || lpad(regexp_extract(url, 'https://slotdata\.example/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/', 2), 2, '0') || '-' || lpad(regexp_extract(url, 'https://slotdata\.example/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/', 3), 2, '0') AS DATE) END AS date,
  CASE WHEN regexp_matches(url, 'https://slotdata\.example/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/') THEN upper(replace(regexp_extract(url, 'https://slotdata\.example/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/', 4), '-', '_')) END AS hall_slug
FROM (SELECT DISTINCT url FROM stored_pages)
