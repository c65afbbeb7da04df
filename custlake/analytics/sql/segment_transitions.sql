-- needs: segment_backfill
SELECT *, customers / sum(customers) OVER (PARTITION BY month_end, from_segment) AS share
FROM (
    SELECT later.snapshot_date AS month_end, coalesce(earlier.customer_segment, 'None') AS from_segment,
           later.customer_segment AS to_segment, count(*) AS customers
    FROM segment_backfill later
    LEFT JOIN month_end_snapshots earlier
        ON earlier.customer_id = later.customer_id AND last_day(earlier.snapshot_date + 1) = later.snapshot_date
    GROUP BY ALL
)
