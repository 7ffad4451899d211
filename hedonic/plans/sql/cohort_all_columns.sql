-- Every parcel and sale column of the cohort rows, NaN as NULL.
SELECT
  p.parcelid,
  p.propertylandusetypeid,
  p.fips,
  p.regionidcity,
  p.regionidzip,
  CASE WHEN isnan(p.latitude) THEN NULL ELSE p.latitude END AS latitude,
  CASE WHEN isnan(p.longitude) THEN NULL ELSE p.longitude END AS longitude,
  CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END AS bathroomcnt,
  CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END AS bedroomcnt,
  CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
  CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END AS lotsizesquarefeet,
  CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END AS yearbuilt,
  CASE WHEN isnan(p.structuretaxvaluedollarcnt) THEN NULL ELSE p.structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
  CASE WHEN isnan(p.landtaxvaluedollarcnt) THEN NULL ELSE p.landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
  CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS taxvaluedollarcnt,
  p.assessmentyear,
  CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END AS taxamount,
  p.propertyzoningdesc,
  p.censustractandblock,
  t.id,
  CASE WHEN isnan(t.logerror) THEN NULL ELSE t.logerror END AS logerror,
  t.transactiondate,
  t.recorded_at
FROM parcel_transactions t
  JOIN parcels p ON p.parcelid = t.parcelid
  WHERE p.propertylandusetypeid = 261
    AND t.transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-06-30'
