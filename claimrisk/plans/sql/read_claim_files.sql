SELECT * EXCLUDE (received_at) FROM $records
