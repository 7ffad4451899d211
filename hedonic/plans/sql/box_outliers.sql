-- Clean-cohort rows strictly outside a measure's fences.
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
  SELECT 'bathroomcnt' AS column_name, bathroomcnt AS value FROM clean
  UNION ALL SELECT 'bedroomcnt' AS column_name, bedroomcnt AS value FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS column_name, calculatedfinishedsquarefeet AS value FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS column_name, lotsizesquarefeet AS value FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS column_name, taxvaluedollarcnt AS value FROM clean
),
q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75
  FROM long GROUP BY column_name
),
fences AS (
  SELECT *, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS lower_fence, q75 + 1.5 * (q75 - q25) AS upper_fence FROM q
),
rows AS (
  SELECT 'bathroomcnt' AS column_name, parcelid, fips, bathroomcnt AS value FROM clean
  UNION ALL SELECT 'bedroomcnt' AS column_name, parcelid, fips, bedroomcnt AS value FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS column_name, parcelid, fips, calculatedfinishedsquarefeet AS value FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS column_name, parcelid, fips, lotsizesquarefeet AS value FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS column_name, parcelid, fips, taxvaluedollarcnt AS value FROM clean
)
SELECT r.column_name, r.parcelid, r.fips, r.value FROM rows r JOIN fences f ON f.column_name = r.column_name
WHERE r.value < f.lower_fence OR r.value > f.upper_fence
