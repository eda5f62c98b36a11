WITH offers AS (
    SELECT listing_id, departement, prix_acquisition, loyer_estime
    FROM fact_listings JOIN dim_location USING (code_insee)
    WHERE departement IS NOT NULL AND prix_acquisition > 0 AND loyer_estime > 0
        AND isfinite(prix_acquisition) AND isfinite(loyer_estime)
)
SELECT * FROM offers o
WHERE NOT EXISTS (
    FROM offers rival
    WHERE rival.departement = o.departement
        AND rival.prix_acquisition <= o.prix_acquisition AND rival.loyer_estime >= o.loyer_estime
        AND (rival.prix_acquisition < o.prix_acquisition OR rival.loyer_estime > o.loyer_estime)
)
