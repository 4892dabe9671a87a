SELECT DISTINCT topic, record_partition, record_offset,
       field_position, field_name, field_type, field_text
FROM service_records
JOIN fields USING (record_value)
