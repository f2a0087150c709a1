WITH {log}
SELECT line_no, n_fields, date_text, city, venue, bands_text, canceled_text,
       boxoffice_text, presale_text, pattern, note
FROM log_fields
