WITH named AS (
    SELECT *,
           CASE WHEN regexp_matches(src_file, '^data_[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)')
                THEN make_timestamptz(CAST(substr(src_file, 6, 4) AS INTEGER),
                                      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                    substr(src_file, 11, 3)),
                                      1, 0, 0, 0, 'UTC')
           END AS file_month
    FROM event_log
)
SELECT src_file, any_value(file_month) AS file_month, count(*) AS rows,
       CASE WHEN any_value(file_month) IS NOT NULL THEN count(*) FILTER (WHERE event_time < file_month) END AS late_rows,
       CASE WHEN any_value(file_month) IS NOT NULL
            THEN count(*) FILTER (WHERE event_time >= file_month + INTERVAL 1 MONTH) END AS after_rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows
FROM named GROUP BY src_file
