SELECT * FROM (VALUES
    ('fact_listings', 'listing_id,code_insee,property_id,prix_acquisition,loyer_estime,'
        || 'rentabilite_brute,cashflow,score_investissement,date_creation,metadata', 0),
    ('dim_properties', 'property_id,type_bien,surface,nb_pieces,dpe_class,annee_construction', 0),
    ('agg_market_trends', 'ville,date_jour,prix_m2_moyen,nb_annonces', 0)
) AS empty_tables (table_name, column_names, n_rows)
UNION ALL
SELECT 'dim_location', 'code_insee,ville,code_postal,departement,zone_tendu', count(*)
FROM dim_location
UNION ALL
SELECT 'ref_georisques', 'code_insee,risque_inondation,risque_industriel,risque_sismique', count(*)
FROM ref_georisques
UNION ALL
SELECT 'ref_taux', 'id,date_valeur,taux_interet_moyen,taux_usure', count(DISTINCT date_valeur)
FROM ref_taux
