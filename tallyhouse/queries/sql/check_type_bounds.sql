WITH {{dump_cells}}
SELECT line_id, column_name, source, size AS allowed_size,
    strlen(if(kind = 'S', value, regexp_extract(value, '^-?0*(\d*)', 1))) AS actual_size
FROM cells WHERE actual_size > size
