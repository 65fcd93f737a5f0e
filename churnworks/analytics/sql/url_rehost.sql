SELECT event_id, url,
       regexp_replace(url, 'https?://[^/\n]*/', 'https://store.example/', 'g') AS new_url
FROM raw_events
