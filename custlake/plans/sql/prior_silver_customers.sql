-- needs: cleaned_rows
SELECT DISTINCT * EXCLUDE (origin, revision_id, change_kind, changed_at, lenient, strict)
FROM cleaned_rows
WHERE origin = 'prior' AND lenient
