-- Tax amount over assessed value of every cohort sale.
WITH rates AS (
  SELECT p.parcelid, p.fips,
    CASE WHEN isnan(p.taxamount) OR isnan(p.taxvaluedollarcnt) OR p.taxvaluedollarcnt = 0 THEN NULL
         ELSE p.taxamount / p.taxvaluedollarcnt END AS tax_rate
  FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
)
SELECT * FROM rates
