-- uses: lookup_receivers
SELECT email, if(found, 'update', 'insert') AS action, if(found, 'PUT', 'POST') AS method,
       '/groups.json/g1/receivers'
           || if(found, '/' || replace(replace(url_encode(email), '~', '%7E'), '%2A', '*'), '') AS path
FROM lookup_receivers
