-- uses: literal_mode_export, collapse_receivers
WITH former AS (
    SELECT email, arg_max(COLUMNS(['nachname', 'vorname', 'ort', 'city', 'street', 'zip', 'country']), turn),
           coalesce(arg_max(nullif(item_count, 0), turn), 0) AS item_count
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY email ORDER BY audience, registered NULLS FIRST, customers_id NULLS FIRST
               ) AS turn
        FROM literal_mode_export
    )
    GROUP BY email
)
SELECT *
FROM (
    SELECT email,
           unnest(['nachname', 'vorname', 'ort', 'city', 'street', 'zip', 'country', 'item_count']) AS field,
           unnest([f.nachname, f.vorname, f.ort, f.city, f.street, f.zip, f.country, f.item_count::TEXT])
               AS former_value,
           unnest([c.nachname, c.vorname, c.ort, c.city, c.street, c.zip, c.country, c.item_count::TEXT])
               AS corrected_value
    FROM former f
    JOIN collapse_receivers c USING (email)
)
WHERE former_value IS DISTINCT FROM corrected_value
