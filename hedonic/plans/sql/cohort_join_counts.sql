-- Counts that account for the cohort join.
WITH feed AS (
  SELECT t.parcelid, t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30' AS in_p
  FROM parcel_transactions t
),
cohort AS (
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
matched AS (
  SELECT count(*) AS n FROM feed f WHERE f.in_p AND EXISTS (SELECT 1 FROM parcels p WHERE p.parcelid = f.parcelid)
)
SELECT
  (SELECT count(*) FROM feed)::BIGINT AS feed_rows,
  (SELECT count(*) FROM feed WHERE in_p)::BIGINT AS in_period,
  (SELECT n FROM matched)::BIGINT AS matched,
  ((SELECT count(*) FROM feed WHERE in_p) - (SELECT n FROM matched))::BIGINT AS orphan,
  (SELECT count(*) FROM cohort)::BIGINT AS cohort_rows,
  (SELECT count(DISTINCT parcelid) FROM cohort)::BIGINT AS cohort_parcels,
  ((SELECT count(*) FROM cohort) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort)))::BIGINT AS repeated_rows,
  (SELECT count(*) FROM clean)::BIGINT AS clean_rows
