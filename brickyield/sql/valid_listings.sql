-- Listings that pass the quality rules.
SELECT *, price / surface AS prix_m2
FROM listings
WHERE surface > 10 AND surface <= 500 AND price > 0 AND price <= 5000000
