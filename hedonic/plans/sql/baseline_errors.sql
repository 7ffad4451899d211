-- Error sums of the mean-value baseline on the clean cohort.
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
e AS (SELECT taxvaluedollarcnt - (SELECT avg(taxvaluedollarcnt) FROM clean) AS d FROM clean)
SELECT count(*)::BIGINT AS n, sum(d * d) AS sse, sum(d * d) / count(*) AS mse, sqrt(sum(d * d) / count(*)) AS rmse FROM e
