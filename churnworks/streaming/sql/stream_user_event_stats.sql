-- uses: event_totals
SELECT * FROM event_totals
