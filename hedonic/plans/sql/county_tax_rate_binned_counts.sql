-- Each county's tax rates in 50 equal-width right-closed bins over its range.
WITH rates AS (
  SELECT p.parcelid, p.fips,
    CASE WHEN isnan(p.taxamount) OR isnan(p.taxvaluedollarcnt) OR p.taxvaluedollarcnt = 0 THEN NULL
         ELSE p.taxamount / p.taxvaluedollarcnt END AS tax_rate
  FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
),
vals AS (SELECT fips, tax_rate AS v FROM rates WHERE fips IS NOT NULL AND tax_rate IS NOT NULL),
rng AS (
  SELECT fips, min(v) AS lo, max(v) AS hi FROM vals GROUP BY fips
),
adj AS (
  SELECT fips,
    CASE WHEN lo = hi THEN lo - (CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END) ELSE lo END AS a,
    CASE WHEN lo = hi THEN hi + (CASE WHEN hi = 0 THEN 0.001 ELSE abs(hi) * 0.001 END) ELSE hi END AS b,
    lo = hi AS same
  FROM rng
),
grid AS (
  SELECT fips, i AS bin,
    CASE WHEN i = 0 AND NOT same THEN a - (b - a) * 0.001 ELSE a + i * ((b - a) / 50) END AS lower,
    CASE WHEN i + 1 = 50 THEN b ELSE a + (i + 1) * ((b - a) / 50) END AS upper
  FROM adj, range(0, 50) r(i)
)
SELECT g.fips, g.bin::INT AS bin, g.lower, g.upper,
  (SELECT count(*) FROM vals v WHERE v.fips = g.fips AND v.v > g.lower AND v.v <= g.upper)::BIGINT AS n
FROM grid g
