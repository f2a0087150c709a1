WITH {log}
SELECT line_no, bands_text, bands FROM parsed
