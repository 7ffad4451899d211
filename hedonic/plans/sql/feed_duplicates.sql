-- Re-delivered sale records per county and month of the whole feed.
SELECT date_trunc('month', t.transactiondate)::DATE AS month, p.fips,
  count(*)::BIGINT AS feed_rows,
  count(DISTINCT t.id)::BIGINT AS distinct_ids,
  (count(*) - count(DISTINCT t.id))::BIGINT AS repeated_rows
FROM parcel_transactions t LEFT JOIN parcels p ON p.parcelid = t.parcelid
GROUP BY 1, 2
