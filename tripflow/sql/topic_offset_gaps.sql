-- Per topic partition: offset range, distinct records, gaps and repeated reads.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeated_rows,
       min("timestamp") AS first_published, max("timestamp") AS last_published
FROM ride_messages GROUP BY 1, 2
