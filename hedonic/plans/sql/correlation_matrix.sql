-- Pearson correlation of every ordered pair of clean-cohort measures.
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
  SELECT 'bathroomcnt' AS col_a, 'bathroomcnt' AS col_b, count(bathroomcnt + bathroomcnt)::BIGINT AS n, CASE WHEN count(bathroomcnt + bathroomcnt) < 2 OR var_pop(bathroomcnt) = 0 OR var_pop(bathroomcnt) = 0 THEN NULL ELSE corr(bathroomcnt, bathroomcnt) END AS r FROM clean
  UNION ALL SELECT 'bathroomcnt' AS col_a, 'bedroomcnt' AS col_b, count(bathroomcnt + bedroomcnt)::BIGINT AS n, CASE WHEN count(bathroomcnt + bedroomcnt) < 2 OR var_pop(bathroomcnt) = 0 OR var_pop(bedroomcnt) = 0 THEN NULL ELSE corr(bathroomcnt, bedroomcnt) END AS r FROM clean
  UNION ALL SELECT 'bathroomcnt' AS col_a, 'calculatedfinishedsquarefeet' AS col_b, count(bathroomcnt + calculatedfinishedsquarefeet)::BIGINT AS n, CASE WHEN count(bathroomcnt + calculatedfinishedsquarefeet) < 2 OR var_pop(bathroomcnt) = 0 OR var_pop(calculatedfinishedsquarefeet) = 0 THEN NULL ELSE corr(bathroomcnt, calculatedfinishedsquarefeet) END AS r FROM clean
  UNION ALL SELECT 'bathroomcnt' AS col_a, 'lotsizesquarefeet' AS col_b, count(bathroomcnt + lotsizesquarefeet)::BIGINT AS n, CASE WHEN count(bathroomcnt + lotsizesquarefeet) < 2 OR var_pop(bathroomcnt) = 0 OR var_pop(lotsizesquarefeet) = 0 THEN NULL ELSE corr(bathroomcnt, lotsizesquarefeet) END AS r FROM clean
  UNION ALL SELECT 'bathroomcnt' AS col_a, 'taxvaluedollarcnt' AS col_b, count(bathroomcnt + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(bathroomcnt + taxvaluedollarcnt) < 2 OR var_pop(bathroomcnt) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(bathroomcnt, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'bedroomcnt' AS col_a, 'bathroomcnt' AS col_b, count(bedroomcnt + bathroomcnt)::BIGINT AS n, CASE WHEN count(bedroomcnt + bathroomcnt) < 2 OR var_pop(bedroomcnt) = 0 OR var_pop(bathroomcnt) = 0 THEN NULL ELSE corr(bedroomcnt, bathroomcnt) END AS r FROM clean
  UNION ALL SELECT 'bedroomcnt' AS col_a, 'bedroomcnt' AS col_b, count(bedroomcnt + bedroomcnt)::BIGINT AS n, CASE WHEN count(bedroomcnt + bedroomcnt) < 2 OR var_pop(bedroomcnt) = 0 OR var_pop(bedroomcnt) = 0 THEN NULL ELSE corr(bedroomcnt, bedroomcnt) END AS r FROM clean
  UNION ALL SELECT 'bedroomcnt' AS col_a, 'calculatedfinishedsquarefeet' AS col_b, count(bedroomcnt + calculatedfinishedsquarefeet)::BIGINT AS n, CASE WHEN count(bedroomcnt + calculatedfinishedsquarefeet) < 2 OR var_pop(bedroomcnt) = 0 OR var_pop(calculatedfinishedsquarefeet) = 0 THEN NULL ELSE corr(bedroomcnt, calculatedfinishedsquarefeet) END AS r FROM clean
  UNION ALL SELECT 'bedroomcnt' AS col_a, 'lotsizesquarefeet' AS col_b, count(bedroomcnt + lotsizesquarefeet)::BIGINT AS n, CASE WHEN count(bedroomcnt + lotsizesquarefeet) < 2 OR var_pop(bedroomcnt) = 0 OR var_pop(lotsizesquarefeet) = 0 THEN NULL ELSE corr(bedroomcnt, lotsizesquarefeet) END AS r FROM clean
  UNION ALL SELECT 'bedroomcnt' AS col_a, 'taxvaluedollarcnt' AS col_b, count(bedroomcnt + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(bedroomcnt + taxvaluedollarcnt) < 2 OR var_pop(bedroomcnt) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(bedroomcnt, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS col_a, 'bathroomcnt' AS col_b, count(calculatedfinishedsquarefeet + bathroomcnt)::BIGINT AS n, CASE WHEN count(calculatedfinishedsquarefeet + bathroomcnt) < 2 OR var_pop(calculatedfinishedsquarefeet) = 0 OR var_pop(bathroomcnt) = 0 THEN NULL ELSE corr(calculatedfinishedsquarefeet, bathroomcnt) END AS r FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS col_a, 'bedroomcnt' AS col_b, count(calculatedfinishedsquarefeet + bedroomcnt)::BIGINT AS n, CASE WHEN count(calculatedfinishedsquarefeet + bedroomcnt) < 2 OR var_pop(calculatedfinishedsquarefeet) = 0 OR var_pop(bedroomcnt) = 0 THEN NULL ELSE corr(calculatedfinishedsquarefeet, bedroomcnt) END AS r FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS col_a, 'calculatedfinishedsquarefeet' AS col_b, count(calculatedfinishedsquarefeet + calculatedfinishedsquarefeet)::BIGINT AS n, CASE WHEN count(calculatedfinishedsquarefeet + calculatedfinishedsquarefeet) < 2 OR var_pop(calculatedfinishedsquarefeet) = 0 OR var_pop(calculatedfinishedsquarefeet) = 0 THEN NULL ELSE corr(calculatedfinishedsquarefeet, calculatedfinishedsquarefeet) END AS r FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS col_a, 'lotsizesquarefeet' AS col_b, count(calculatedfinishedsquarefeet + lotsizesquarefeet)::BIGINT AS n, CASE WHEN count(calculatedfinishedsquarefeet + lotsizesquarefeet) < 2 OR var_pop(calculatedfinishedsquarefeet) = 0 OR var_pop(lotsizesquarefeet) = 0 THEN NULL ELSE corr(calculatedfinishedsquarefeet, lotsizesquarefeet) END AS r FROM clean
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS col_a, 'taxvaluedollarcnt' AS col_b, count(calculatedfinishedsquarefeet + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(calculatedfinishedsquarefeet + taxvaluedollarcnt) < 2 OR var_pop(calculatedfinishedsquarefeet) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(calculatedfinishedsquarefeet, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS col_a, 'bathroomcnt' AS col_b, count(lotsizesquarefeet + bathroomcnt)::BIGINT AS n, CASE WHEN count(lotsizesquarefeet + bathroomcnt) < 2 OR var_pop(lotsizesquarefeet) = 0 OR var_pop(bathroomcnt) = 0 THEN NULL ELSE corr(lotsizesquarefeet, bathroomcnt) END AS r FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS col_a, 'bedroomcnt' AS col_b, count(lotsizesquarefeet + bedroomcnt)::BIGINT AS n, CASE WHEN count(lotsizesquarefeet + bedroomcnt) < 2 OR var_pop(lotsizesquarefeet) = 0 OR var_pop(bedroomcnt) = 0 THEN NULL ELSE corr(lotsizesquarefeet, bedroomcnt) END AS r FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS col_a, 'calculatedfinishedsquarefeet' AS col_b, count(lotsizesquarefeet + calculatedfinishedsquarefeet)::BIGINT AS n, CASE WHEN count(lotsizesquarefeet + calculatedfinishedsquarefeet) < 2 OR var_pop(lotsizesquarefeet) = 0 OR var_pop(calculatedfinishedsquarefeet) = 0 THEN NULL ELSE corr(lotsizesquarefeet, calculatedfinishedsquarefeet) END AS r FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS col_a, 'lotsizesquarefeet' AS col_b, count(lotsizesquarefeet + lotsizesquarefeet)::BIGINT AS n, CASE WHEN count(lotsizesquarefeet + lotsizesquarefeet) < 2 OR var_pop(lotsizesquarefeet) = 0 OR var_pop(lotsizesquarefeet) = 0 THEN NULL ELSE corr(lotsizesquarefeet, lotsizesquarefeet) END AS r FROM clean
  UNION ALL SELECT 'lotsizesquarefeet' AS col_a, 'taxvaluedollarcnt' AS col_b, count(lotsizesquarefeet + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(lotsizesquarefeet + taxvaluedollarcnt) < 2 OR var_pop(lotsizesquarefeet) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(lotsizesquarefeet, taxvaluedollarcnt) END AS r FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS col_a, 'bathroomcnt' AS col_b, count(taxvaluedollarcnt + bathroomcnt)::BIGINT AS n, CASE WHEN count(taxvaluedollarcnt + bathroomcnt) < 2 OR var_pop(taxvaluedollarcnt) = 0 OR var_pop(bathroomcnt) = 0 THEN NULL ELSE corr(taxvaluedollarcnt, bathroomcnt) END AS r FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS col_a, 'bedroomcnt' AS col_b, count(taxvaluedollarcnt + bedroomcnt)::BIGINT AS n, CASE WHEN count(taxvaluedollarcnt + bedroomcnt) < 2 OR var_pop(taxvaluedollarcnt) = 0 OR var_pop(bedroomcnt) = 0 THEN NULL ELSE corr(taxvaluedollarcnt, bedroomcnt) END AS r FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS col_a, 'calculatedfinishedsquarefeet' AS col_b, count(taxvaluedollarcnt + calculatedfinishedsquarefeet)::BIGINT AS n, CASE WHEN count(taxvaluedollarcnt + calculatedfinishedsquarefeet) < 2 OR var_pop(taxvaluedollarcnt) = 0 OR var_pop(calculatedfinishedsquarefeet) = 0 THEN NULL ELSE corr(taxvaluedollarcnt, calculatedfinishedsquarefeet) END AS r FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS col_a, 'lotsizesquarefeet' AS col_b, count(taxvaluedollarcnt + lotsizesquarefeet)::BIGINT AS n, CASE WHEN count(taxvaluedollarcnt + lotsizesquarefeet) < 2 OR var_pop(taxvaluedollarcnt) = 0 OR var_pop(lotsizesquarefeet) = 0 THEN NULL ELSE corr(taxvaluedollarcnt, lotsizesquarefeet) END AS r FROM clean
  UNION ALL SELECT 'taxvaluedollarcnt' AS col_a, 'taxvaluedollarcnt' AS col_b, count(taxvaluedollarcnt + taxvaluedollarcnt)::BIGINT AS n, CASE WHEN count(taxvaluedollarcnt + taxvaluedollarcnt) < 2 OR var_pop(taxvaluedollarcnt) = 0 OR var_pop(taxvaluedollarcnt) = 0 THEN NULL ELSE corr(taxvaluedollarcnt, taxvaluedollarcnt) END AS r FROM clean
