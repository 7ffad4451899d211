-- Summary statistics of every cohort column before cleaning.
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
long AS (
  SELECT 'parcelid' AS column_name, parcelid::DOUBLE AS value FROM cohort
  UNION ALL SELECT 'fips' AS column_name, fips::DOUBLE AS value FROM cohort
  UNION ALL SELECT 'bathroomcnt' AS column_name, bathroomcnt::DOUBLE AS value FROM cohort
  UNION ALL SELECT 'bedroomcnt' AS column_name, bedroomcnt::DOUBLE AS value FROM cohort
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS column_name, calculatedfinishedsquarefeet::DOUBLE AS value FROM cohort
  UNION ALL SELECT 'lotsizesquarefeet' AS column_name, lotsizesquarefeet::DOUBLE AS value FROM cohort
  UNION ALL SELECT 'taxvaluedollarcnt' AS column_name, taxvaluedollarcnt::DOUBLE AS value FROM cohort
)
SELECT column_name, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY column_name
