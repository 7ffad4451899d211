-- Density-scaled histogram of each county's tax rates; 50 bins for 6037, else Freedman-Diaconis.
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
st AS (
  SELECT fips, count(*) AS n, min(v) AS lo, max(v) AS hi,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM vals GROUP BY fips
),
kk AS (
  SELECT *,
    CASE WHEN fips = 6037 THEN 50
         WHEN n < 2 THEN 1
         WHEN iqr > 0 THEN least(50, ceil((hi - lo) / (2 * iqr * pow(n, -1.0 / 3))))
         ELSE least(50, floor(sqrt(n))) END AS k,
    CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS a,
    CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS b
  FROM st
),
grid AS (
  SELECT fips, n AS total, k, i AS bin, a + i * ((b - a) / k) AS lower,
    CASE WHEN i + 1 = k THEN b ELSE a + (i + 1) * ((b - a) / k) END AS upper
  FROM kk, range(0, 50) r(i) WHERE i < k
),
counted AS (
  SELECT g.*, (SELECT count(*) FROM vals v WHERE v.fips = g.fips AND v.v >= g.lower
      AND (v.v < g.upper OR (g.bin = g.k - 1 AND v.v = g.upper))) AS n
  FROM grid g
)
SELECT fips, bin::INT AS bin, lower, upper, n::BIGINT AS n, n / (total * (upper - lower)) AS density FROM counted
