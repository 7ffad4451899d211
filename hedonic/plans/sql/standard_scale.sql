-- Clean-cohort measures standardized by mean and population deviation.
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
  SELECT avg(bathroomcnt) AS mu_bathroomcnt, CASE WHEN stddev_pop(bathroomcnt) = 0 THEN 1 ELSE stddev_pop(bathroomcnt) END AS sd_bathroomcnt,
    avg(bedroomcnt) AS mu_bedroomcnt, CASE WHEN stddev_pop(bedroomcnt) = 0 THEN 1 ELSE stddev_pop(bedroomcnt) END AS sd_bedroomcnt,
    avg(calculatedfinishedsquarefeet) AS mu_calculatedfinishedsquarefeet, CASE WHEN stddev_pop(calculatedfinishedsquarefeet) = 0 THEN 1 ELSE stddev_pop(calculatedfinishedsquarefeet) END AS sd_calculatedfinishedsquarefeet,
    avg(lotsizesquarefeet) AS mu_lotsizesquarefeet, CASE WHEN stddev_pop(lotsizesquarefeet) = 0 THEN 1 ELSE stddev_pop(lotsizesquarefeet) END AS sd_lotsizesquarefeet,
    avg(taxvaluedollarcnt) AS mu_taxvaluedollarcnt, CASE WHEN stddev_pop(taxvaluedollarcnt) = 0 THEN 1 ELSE stddev_pop(taxvaluedollarcnt) END AS sd_taxvaluedollarcnt
  FROM clean
)
SELECT parcelid, fips,
  (bathroomcnt - mu_bathroomcnt) / sd_bathroomcnt AS bathroomcnt,
  (bedroomcnt - mu_bedroomcnt) / sd_bedroomcnt AS bedroomcnt,
  (calculatedfinishedsquarefeet - mu_calculatedfinishedsquarefeet) / sd_calculatedfinishedsquarefeet AS calculatedfinishedsquarefeet,
  (lotsizesquarefeet - mu_lotsizesquarefeet) / sd_lotsizesquarefeet AS lotsizesquarefeet,
  (taxvaluedollarcnt - mu_taxvaluedollarcnt) / sd_taxvaluedollarcnt AS taxvaluedollarcnt
FROM clean, prm
