-- Every copy of a detail file, with the date that its name gives.
SELECT file_id, folder, file_name, try_strptime(
    regexp_extract(file_name, '-DETAIL-EFFDT-([0-9]{8})-RUNDT-[0-9]{8}\.csv$', 1), '%Y%m%d'
)::DATE AS snapshot_date
FROM delivered_files
WHERE snapshot_date IS NOT NULL
