WITH exports AS (
    SELECT file_id, regexp_extract(
        file_name, '^legacy_(.+)_([0-9]{4})_(0[1-9]|1[0-2])(?:_[0-9]{2})?\.csv$', ['label', 'y', 'm']
    ) AS part
    FROM delivered_files
)
SELECT file_id, record_no, part.label AS export_label,
       try_cast(part.y || '-' || part.m || '-01' AS DATE) AS date_updated, r.* EXCLUDE (file_id, record_no)
FROM accepted_records r JOIN exports USING (file_id)
WHERE part.label <> ''
