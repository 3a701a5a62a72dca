WITH counted AS (
    SELECT *, len(offsets)::INTEGER AS offset_count, len(readings)::INTEGER AS value_count,
           len(flags)::INTEGER AS flag_count
    FROM series_chunks
), checked AS (
    SELECT key_hex, unnest([
        if(offset_count = 0, 'empty', NULL),
        if(octet_length(offset_bytes) % 4 + octet_length(value_bytes) % 4 > 0, 'ragged', NULL),
        if(value_count <> offset_count, 'value_count', NULL),
        if(flag_count <> offset_count, 'flag_count', NULL),
        if(list_bool_or([offsets[i + 1] < offsets[i] FOR i IN range(1, offset_count)]), 'unsorted', NULL),
        if(key_offset_ms <> coalesce(offsets[1], 0), 'key_offset', NULL)]) AS finding,
           offset_count, value_count, flag_count
    FROM counted
)
SELECT * FROM checked WHERE finding IS NOT NULL
