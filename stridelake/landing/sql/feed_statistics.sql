WITH per_file AS (
    SELECT feed, count(*) FILTER (WHERE regexp_matches(rawline, '[^ \t\r\n]')) AS records,
        sum(strlen(rawline) + 1) AS bytes
    FROM landing_lines
    GROUP BY feed, filepath
)
SELECT feed, count(*) AS object_count, sum(records)::BIGINT AS record_count, sum(bytes)::BIGINT AS size_bytes,
    (sum(bytes) // nullif(sum(records), 0))::BIGINT AS average_record_size, max(bytes)::BIGINT AS largest_file_bytes
FROM per_file
GROUP BY feed
