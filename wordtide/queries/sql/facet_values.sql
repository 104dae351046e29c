SELECT field_name, value_id, field_value, uses FROM dictionaries WHERE uses > 20 AND value_id <= 500
