-- Raw records that cannot be decoded losslessly, with the first failing check.
WITH records AS (
    SELECT DISTINCT topic, partition, "offset", key, value FROM topic_records
    WHERE topic IN ('web.clickstream.v2', 'crm.user-region.v1')
),
checked AS (
    SELECT topic, partition, "offset", CAST(octet_length(value) AS INTEGER) AS value_length,
           CASE WHEN key IS NOT NULL AND try(decode(key)) IS NULL THEN 'key is not valid UTF-8'
                WHEN topic = 'web.clickstream.v2' AND value IS NOT NULL AND octet_length(value) <> 8
                    THEN 'value must be 8 bytes'
                WHEN topic = 'crm.user-region.v1' AND value IS NOT NULL AND try(decode(value)) IS NULL
                    THEN 'value is not valid UTF-8' END AS reason
    FROM records
)
SELECT topic, partition, "offset", reason, value_length FROM checked WHERE reason IS NOT NULL
