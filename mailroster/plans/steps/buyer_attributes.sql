-- uses: union_audiences
SELECT customers_id, nachname, vorname, m__nnlich_weiblich, geburtsdatum, ort, street, zip, country,
       city, firstname, lastname, geschlecht, company
FROM union_audiences
WHERE audience = 'buyer'
