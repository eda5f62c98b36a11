SELECT count(*) AS nb_annonces, avg(rentabilite_brute) AS rentabilite_moyenne FROM fact_listings
