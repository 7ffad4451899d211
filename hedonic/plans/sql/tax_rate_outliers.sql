-- Cohort sales whose tax rate lies strictly outside its county's 1.5-IQR fences.
WITH rates AS (
  SELECT p.parcelid, p.fips,
    CASE WHEN isnan(p.taxamount) OR isnan(p.taxvaluedollarcnt) OR p.taxvaluedollarcnt = 0 THEN NULL
         ELSE p.taxamount / p.taxvaluedollarcnt END AS tax_rate
  FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
),
vals AS (SELECT * FROM rates WHERE fips IS NOT NULL AND tax_rate IS NOT NULL),
fences AS (
  SELECT fips,
    quantile_cont(tax_rate, 0.25) - 1.5 * (quantile_cont(tax_rate, 0.75) - quantile_cont(tax_rate, 0.25)) AS lower_fence,
    quantile_cont(tax_rate, 0.75) + 1.5 * (quantile_cont(tax_rate, 0.75) - quantile_cont(tax_rate, 0.25)) AS upper_fence
  FROM vals GROUP BY fips
)
SELECT v.fips, v.parcelid, v.tax_rate, f.lower_fence, f.upper_fence
FROM vals v JOIN fences f ON f.fips = v.fips
WHERE v.tax_rate < f.lower_fence OR v.tax_rate > f.upper_fence
