"""Column expressions used by the concert jobs; all are Spark built-ins
except ``fold_name``, which needs Unicode normalisation."""

from gigbook.functions.text import (
    bad_pattern,
    bad_price,
    fill_placeholder,
    fold_name,
    format_date,
    join_list,
    mask_placeholder,
    parse_date,
    parse_flag,
    parse_price,
    price_overflow,
    split_list,
    table_line,
    year_label,
)
