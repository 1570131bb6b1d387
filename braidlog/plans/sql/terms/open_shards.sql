-- The shards that take writes, with their ranges as numbers and in hexadecimal digits.
SELECT *, starting_hash_key::UHUGEINT AS lowest, ending_hash_key::UHUGEINT AS highest,
    lower(lpad(hex(lowest), 32, '0')) AS lowest_hex,
    lower(lpad(hex(highest), 32, '0')) AS highest_hex
FROM shard_listing
WHERE ending_sequence_number IS NULL
