-- What each topic partition delivers: records loaded, records in quarantine, and the range of offsets.
WITH records AS (
    SELECT DISTINCT topic, partition, "offset",
           topic = 'web.clickstream.v2' AND value IS NOT NULL AND octet_length(value) <> 8 AS broken
    FROM topic_records WHERE topic IN ('web.clickstream.v2', 'crm.user-region.v1')
)
SELECT topic, partition, count(*) FILTER (WHERE NOT broken) AS n_loaded, count(*) FILTER (WHERE broken) AS n_quarantined,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM records GROUP BY topic, partition
