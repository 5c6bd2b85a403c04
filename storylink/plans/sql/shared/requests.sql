SELECT lookup_id, url,
    coalesce(date_from, DATE '2015-08-11') AS date_from,
    coalesce(date_to, DATE '2015-08-14') AS date_to
FROM url_lookups
