-- Every stored record, with the body between its magic bytes and checksum in hexadecimal digits.
SELECT *,
    starts_with(hex(data), 'F3899AC2') AS has_magic,
    has_magic AND octet_length(data) > 20 AS has_envelope,
    CASE WHEN has_envelope THEN hex(data)[9:-33] END AS body,
    has_envelope AND upper(md5(unhex(body))) = right(hex(data), 32) AS is_frame
FROM stream_records
