SELECT * EXCLUDE (property_id, metadata) FROM fact_listings
