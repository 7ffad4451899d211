-- Clean-cohort measures mapped linearly onto [0, 1].
WITH cohort AS (
  SELECT p.parcelid, p.fips,
    CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathroomcnt,
    CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedroomcnt,
    CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
    CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END AS lotsizesquarefeet,
    CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS taxvaluedollarcnt
  FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
),
clean AS (
  SELECT * FROM cohort
  WHERE parcelid IS NOT NULL AND fips IS NOT NULL AND bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
),
prm AS (
  SELECT min(bathroomcnt) AS lo_bathroomcnt, CASE WHEN max(bathroomcnt) - min(bathroomcnt) = 0 THEN 1 ELSE max(bathroomcnt) - min(bathroomcnt) END AS w_bathroomcnt,
    min(bedroomcnt) AS lo_bedroomcnt, CASE WHEN max(bedroomcnt) - min(bedroomcnt) = 0 THEN 1 ELSE max(bedroomcnt) - min(bedroomcnt) END AS w_bedroomcnt,
    min(calculatedfinishedsquarefeet) AS lo_calculatedfinishedsquarefeet, CASE WHEN max(calculatedfinishedsquarefeet) - min(calculatedfinishedsquarefeet) = 0 THEN 1 ELSE max(calculatedfinishedsquarefeet) - min(calculatedfinishedsquarefeet) END AS w_calculatedfinishedsquarefeet,
    min(lotsizesquarefeet) AS lo_lotsizesquarefeet, CASE WHEN max(lotsizesquarefeet) - min(lotsizesquarefeet) = 0 THEN 1 ELSE max(lotsizesquarefeet) - min(lotsizesquarefeet) END AS w_lotsizesquarefeet,
    min(taxvaluedollarcnt) AS lo_taxvaluedollarcnt, CASE WHEN max(taxvaluedollarcnt) - min(taxvaluedollarcnt) = 0 THEN 1 ELSE max(taxvaluedollarcnt) - min(taxvaluedollarcnt) END AS w_taxvaluedollarcnt
  FROM clean
)
SELECT parcelid, fips,
  0 + (bathroomcnt - lo_bathroomcnt) / w_bathroomcnt * (1 - 0) AS bathroomcnt,
  0 + (bedroomcnt - lo_bedroomcnt) / w_bedroomcnt * (1 - 0) AS bedroomcnt,
  0 + (calculatedfinishedsquarefeet - lo_calculatedfinishedsquarefeet) / w_calculatedfinishedsquarefeet * (1 - 0) AS calculatedfinishedsquarefeet,
  0 + (lotsizesquarefeet - lo_lotsizesquarefeet) / w_lotsizesquarefeet * (1 - 0) AS lotsizesquarefeet,
  0 + (taxvaluedollarcnt - lo_taxvaluedollarcnt) / w_taxvaluedollarcnt * (1 - 0) AS taxvaluedollarcnt
FROM clean, prm
