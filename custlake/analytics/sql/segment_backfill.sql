-- needs: month_end_snapshots
SELECT * FROM month_end_snapshots WHERE snapshot_date >= DATE '2024-07-31'
