-- uses: message_objects
SELECT feed, partition_id,
       count(*) AS message_count,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       count(*) FILTER (msg_ts < previous_ts) AS backward_steps,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       max(in_minute) AS peak_per_minute
FROM (
    SELECT *,
           lag(msg_ts) OVER (PARTITION BY feed, partition_id ORDER BY msg_offset) AS previous_ts,
           count(*) OVER (PARTITION BY feed, partition_id, date_trunc('minute', msg_ts))
               AS in_minute
    FROM message_objects
)
GROUP BY feed, partition_id
