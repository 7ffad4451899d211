-- Counties among the cohort sales.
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
)
SELECT DISTINCT fips FROM cohort
