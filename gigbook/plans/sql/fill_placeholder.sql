WITH {log}
SELECT line_no, city, venue AS venue_text, venue_filled AS venue FROM parsed WHERE n_fields >= 3
