SELECT line_no, supplement, field_name, field_value, is_anchor FROM tsv_cells
