WITH parsed AS (
    SELECT account_id, unnest([false, true]) AS is_aah,
           regexp_extract(college_type, '^(?:Public|Private for-profit|Private not-for-profit), (.*)$', 1) AS length,
           CASE WHEN length = '2-year' THEN '2 yr' WHEN length = '4-year or above' THEN '4 yr'
                WHEN college_type IN ('Non-accredited', '< 2-year, Private for-profit',
                                      'Private for-profit, less than 2-year') THEN 'Trade'
                WHEN college_type IN ('Employment', 'Military Enlistment') THEN 'Employment'
                ELSE 'Unknown' END AS simple_type,
           try_cast(regexp_extract(COLUMNS('(.*)_pct'), '^([0-9]+\.?[0-9]*|\.[0-9]+)%?$', 1) AS DOUBLE) / 100 AS '\1'
    FROM crm_accounts
), chosen AS (
    SELECT *, if(is_aah, grad_aah, grad) AS base, if(is_aah, transfer_aah, transfer) AS moved,
           (grad - grad_aah) / 2 AS half
    FROM parsed
)
SELECT account_id, is_aah, simple_type,
       CASE WHEN simple_type = '2 yr' AND moved <> 0 THEN coalesce(base, 0) + moved / 2
            WHEN simple_type IN ('2 yr', '4 yr') THEN base ELSE 0 END AS grad_rate,
       CASE WHEN simple_type NOT IN ('2 yr', '4 yr') THEN 0
            WHEN is_aah AND grad <> 0 AND grad_aah <> 0 AND retention <> 0 AND 0 < half AND round(retention - half, 12) > 0
                THEN retention - half
            ELSE retention END AS retention_rate
FROM chosen
