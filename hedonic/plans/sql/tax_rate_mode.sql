-- Most frequent tax rate per county, the smallest on a tie.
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
)
SELECT fips, mode, n::BIGINT AS n FROM modes
