SELECT * EXCLUDE (is_test) FROM (${units})
