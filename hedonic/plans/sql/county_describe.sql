-- Summary statistics of each measure of the clean cohort per county.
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
long AS (
  SELECT fips, 'bathroomcnt' AS column_name, bathroomcnt AS value FROM clean
  UNION ALL SELECT fips, 'bedroomcnt' AS column_name, bedroomcnt AS value FROM clean
  UNION ALL SELECT fips, 'calculatedfinishedsquarefeet' AS column_name, calculatedfinishedsquarefeet AS value FROM clean
  UNION ALL SELECT fips, 'lotsizesquarefeet' AS column_name, lotsizesquarefeet AS value FROM clean
  UNION ALL SELECT fips, 'taxvaluedollarcnt' AS column_name, taxvaluedollarcnt AS value FROM clean
)
SELECT fips, column_name, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY fips, column_name
