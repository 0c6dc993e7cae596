-- Seller names unified by case and spacing, with spellings and sightings.
WITH s AS (SELECT DISTINCT sighting_id, dealer FROM listing_sightings WHERE dealer IS NOT NULL)
SELECT lower(regexp_replace(regexp_replace(dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name, count(DISTINCT dealer) AS variants, count(*) AS sightings FROM s GROUP BY 1
