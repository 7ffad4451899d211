-- Distribution of the cohort's tax rates per county.
WITH rates AS (
  SELECT p.parcelid, p.fips,
    CASE WHEN isnan(p.taxamount) OR isnan(p.taxvaluedollarcnt) OR p.taxvaluedollarcnt = 0 THEN NULL
         ELSE p.taxamount / p.taxvaluedollarcnt END AS tax_rate
  FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
),
value_counts AS (
  SELECT fips, tax_rate, count(*) AS n FROM rates
  WHERE fips IS NOT NULL AND tax_rate IS NOT NULL GROUP BY fips, tax_rate
),
modes AS (
  SELECT fips, tax_rate AS mode, n FROM (
    SELECT *, row_number() OVER (PARTITION BY fips ORDER BY n DESC, tax_rate ASC) AS rn FROM value_counts
  ) WHERE rn = 1
),
summary AS (
  SELECT fips, count(tax_rate) AS count, avg(tax_rate) AS mean, stddev_samp(tax_rate) AS std,
    min(tax_rate) AS min, quantile_cont(tax_rate, 0.25) AS q25, quantile_cont(tax_rate, 0.5) AS median,
    quantile_cont(tax_rate, 0.75) AS q75, max(tax_rate) AS max
  FROM rates WHERE fips IS NOT NULL GROUP BY fips
)
SELECT s.fips, s.count::BIGINT AS count, s.mean, s.std, s.min, s.q25, s.median, s.q75, s.max, m.mode
FROM summary s LEFT JOIN modes m ON m.fips = s.fips
