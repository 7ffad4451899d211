-- Sales of the period by land-use type, any type, with its description.
WITH joined AS (
  SELECT p.propertylandusetypeid, p.parcelid,
    CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS value,
    CASE WHEN isnan(p.taxamount) OR isnan(p.taxvaluedollarcnt) OR p.taxvaluedollarcnt = 0 THEN NULL
         ELSE p.taxamount / p.taxvaluedollarcnt END AS rate
  FROM parcel_transactions t JOIN parcels p ON p.parcelid = t.parcelid
  WHERE t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
),
agg AS (
  SELECT propertylandusetypeid, count(*) AS n_sales, count(DISTINCT parcelid) AS n_parcels,
    avg(value) AS mean_value, quantile_cont(value, 0.5) AS median_value, avg(rate) AS mean_tax_rate
  FROM joined GROUP BY propertylandusetypeid
)
SELECT a.propertylandusetypeid, l.propertylandusedesc, a.n_sales::BIGINT AS n_sales,
  a.n_parcels::BIGINT AS n_parcels, a.mean_value, a.median_value, a.mean_tax_rate
FROM agg a LEFT JOIN land_use_types l ON l.propertylandusetypeid = a.propertylandusetypeid
