-- Sales of the whole feed per calendar month, with how many reach the roll and the cohort.
SELECT date_trunc('month', t.transactiondate)::DATE AS month,
  count(*)::BIGINT AS feed_rows,
  count(DISTINCT t.parcelid)::BIGINT AS parcels,
  count(p.parcelid)::BIGINT AS matched,
  count(*) FILTER (WHERE p.propertylandusetypeid = 261)::BIGINT AS single_family,
  avg(CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) AS mean_value
FROM parcel_transactions t LEFT JOIN parcels p ON p.parcelid = t.parcelid
WHERE t.transactiondate IS NOT NULL
GROUP BY 1
