SELECT * EXCLUDE (hash_hex, hash_key), hash_hex AS effective_hash_key FROM user_records
