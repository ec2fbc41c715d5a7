SELECT * FROM finite_stored_houses
