-- needs: profiles
SELECT * EXCLUDE (basis, source_system) FROM profiles WHERE basis = 'unique'
