-- Without ingestion_date, which is the time of the run.
-- needs: cleaned_rows
SELECT DISTINCT * EXCLUDE (origin, revision_id, change_kind, changed_at, lenient, strict)
FROM cleaned_rows
WHERE origin = 'current' AND lenient
