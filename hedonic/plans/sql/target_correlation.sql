-- Pearson correlation of each clean-cohort measure with assessed value.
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
)
  SELECT 'bathroomcnt' AS column_name, count(bathroomcnt + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(*) < 2 OR var_pop(bathroomcnt) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(bathroomcnt, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'bedroomcnt' AS column_name, count(bedroomcnt + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(*) < 2 OR var_pop(bedroomcnt) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(bedroomcnt, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS column_name, count(calculatedfinishedsquarefeet + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(*) < 2 OR var_pop(calculatedfinishedsquarefeet) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(calculatedfinishedsquarefeet, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS column_name, count(lotsizesquarefeet + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(*) < 2 OR var_pop(lotsizesquarefeet) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(lotsizesquarefeet, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS column_name, count(taxvaluedollarcnt + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(*) < 2 OR var_pop(taxvaluedollarcnt) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(taxvaluedollarcnt, taxvaluedollarcnt) END AS r FROM clean
