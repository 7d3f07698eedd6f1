SELECT id, ('0x' || md5('42:' || id)[:8])::BIGINT < 0.3 * 4294967296 AS held_out
FROM contacts
