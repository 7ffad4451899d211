-- Clean-cohort measures centred on the median and divided by the interquartile range.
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
  SELECT quantile_cont(bathroomcnt, 0.5) AS med_bathroomcnt, CASE WHEN quantile_cont(bathroomcnt, 0.75) - quantile_cont(bathroomcnt, 0.25) = 0 THEN 1 ELSE quantile_cont(bathroomcnt, 0.75) - quantile_cont(bathroomcnt, 0.25) END AS iqr_bathroomcnt,
    quantile_cont(bedroomcnt, 0.5) AS med_bedroomcnt, CASE WHEN quantile_cont(bedroomcnt, 0.75) - quantile_cont(bedroomcnt, 0.25) = 0 THEN 1 ELSE quantile_cont(bedroomcnt, 0.75) - quantile_cont(bedroomcnt, 0.25) END AS iqr_bedroomcnt,
    quantile_cont(calculatedfinishedsquarefeet, 0.5) AS med_calculatedfinishedsquarefeet, CASE WHEN quantile_cont(calculatedfinishedsquarefeet, 0.75) - quantile_cont(calculatedfinishedsquarefeet, 0.25) = 0 THEN 1 ELSE quantile_cont(calculatedfinishedsquarefeet, 0.75) - quantile_cont(calculatedfinishedsquarefeet, 0.25) END AS iqr_calculatedfinishedsquarefeet,
    quantile_cont(lotsizesquarefeet, 0.5) AS med_lotsizesquarefeet, CASE WHEN quantile_cont(lotsizesquarefeet, 0.75) - quantile_cont(lotsizesquarefeet, 0.25) = 0 THEN 1 ELSE quantile_cont(lotsizesquarefeet, 0.75) - quantile_cont(lotsizesquarefeet, 0.25) END AS iqr_lotsizesquarefeet,
    quantile_cont(taxvaluedollarcnt, 0.5) AS med_taxvaluedollarcnt, CASE WHEN quantile_cont(taxvaluedollarcnt, 0.75) - quantile_cont(taxvaluedollarcnt, 0.25) = 0 THEN 1 ELSE quantile_cont(taxvaluedollarcnt, 0.75) - quantile_cont(taxvaluedollarcnt, 0.25) END AS iqr_taxvaluedollarcnt
  FROM clean
)
SELECT parcelid, fips,
  (bathroomcnt - med_bathroomcnt) / iqr_bathroomcnt AS bathroomcnt,
  (bedroomcnt - med_bedroomcnt) / iqr_bedroomcnt AS bedroomcnt,
  (calculatedfinishedsquarefeet - med_calculatedfinishedsquarefeet) / iqr_calculatedfinishedsquarefeet AS calculatedfinishedsquarefeet,
  (lotsizesquarefeet - med_lotsizesquarefeet) / iqr_lotsizesquarefeet AS lotsizesquarefeet,
  (taxvaluedollarcnt - med_taxvaluedollarcnt) / iqr_taxvaluedollarcnt AS taxvaluedollarcnt
FROM clean, prm
