SELECT field_name, value_id, field_value, uses FROM dictionaries
