-- Without ingestion_date, which is the time of the run.
-- needs: profiles
SELECT * EXCLUDE (basis) FROM profiles WHERE basis = 'silver'
