-- Grain hashes carried by more than one report row.
SELECT synth_key, count(*) AS report_rows, count(DISTINCT ticket_source) AS ticket_sources
FROM ra_hourly_sales
WHERE synth_key IS NOT NULL
GROUP BY synth_key
HAVING count(*) > 1
