-- Each year's balance follows from the one before by twelve months of interest and payments.
WITH RECURSIVE rates AS (
    SELECT date_valeur, arg_max(taux_interet_moyen, id) AS rate
    FROM ref_taux
    WHERE date_valeur IS NOT NULL AND taux_interet_moyen IS NOT NULL
    GROUP BY date_valeur
), years AS (
    SELECT
        listing_id,
        greatest(coalesce(rate, 4.5), 0) / 100 / 12 AS r,
        prix_acquisition * if(r > 0, r / (1 - pow(1 + r, -240)), 1 / 240) AS payment,
        0 AS loan_year, prix_acquisition AS opening, prix_acquisition AS closing
    FROM fact_listings ASOF LEFT JOIN rates ON date_creation::DATE >= date_valeur
    WHERE prix_acquisition > 0 AND isfinite(prix_acquisition)
    UNION ALL
    SELECT listing_id, r, payment, loan_year + 1, closing,
        closing * pow(1 + r, 12) - payment * if(r > 0, (pow(1 + r, 12) - 1) / r, 12)
    FROM years
    WHERE loan_year < 20
)
SELECT
    listing_id, loan_year,
    12 * payment - (opening - closing) AS interest_paid,
    opening - closing AS principal_paid,
    if(loan_year = 20, 0, closing) AS closing_balance
FROM years
WHERE loan_year > 0
