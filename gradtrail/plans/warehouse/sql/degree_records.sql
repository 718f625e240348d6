SELECT * EXCLUDE (awards_only, degree_type) FROM degree_versions WHERE NOT awards_only
