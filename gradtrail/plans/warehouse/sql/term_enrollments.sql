SELECT * EXCLUDE (with_newest) FROM term_versions WHERE with_newest
