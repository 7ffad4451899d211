-- Living area in 70 equal-width right-closed bins.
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
rng AS (SELECT min(calculatedfinishedsquarefeet) AS lo, max(calculatedfinishedsquarefeet) AS hi FROM clean),
adj AS (
  SELECT
    CASE WHEN lo = hi THEN lo - (CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END) ELSE lo END AS a,
    CASE WHEN lo = hi THEN hi + (CASE WHEN hi = 0 THEN 0.001 ELSE abs(hi) * 0.001 END) ELSE hi END AS b,
    lo = hi AS same
  FROM rng
),
grid AS (
  SELECT i AS bin,
    CASE WHEN i = 0 AND NOT same THEN a - (b - a) * 0.001 ELSE a + i * ((b - a) / 70) END AS lower,
    CASE WHEN i + 1 = 70 THEN b ELSE a + (i + 1) * ((b - a) / 70) END AS upper
  FROM adj, range(0, 70) r(i)
),
binned AS (
  SELECT g.bin::INT AS bin, g.lower, g.upper,
    (SELECT count(*) FROM clean c WHERE c.calculatedfinishedsquarefeet > g.lower AND c.calculatedfinishedsquarefeet <= g.upper)::BIGINT AS n
  FROM grid g
)
SELECT * FROM binned
