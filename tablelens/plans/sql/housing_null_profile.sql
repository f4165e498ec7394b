-- Percentage of missing values per column, halves rounded to even.
WITH c AS (
 SELECT count(*) AS n,
  count(*) FILTER (WHERE UniqueID IS NULL) AS m1,
  count(*) FILTER (WHERE ParcelID IS NULL) AS m2,
  count(*) FILTER (WHERE LandUse IS NULL) AS m3,
  count(*) FILTER (WHERE PropertyAddress IS NULL) AS m4,
  count(*) FILTER (WHERE SaleDate IS NULL) AS m5,
  count(*) FILTER (WHERE SalePrice IS NULL OR isnan(SalePrice)) AS m6,
  count(*) FILTER (WHERE LegalReference IS NULL) AS m7,
  count(*) FILTER (WHERE SoldAsVacant IS NULL) AS m8,
  count(*) FILTER (WHERE OwnerName IS NULL) AS m9,
  count(*) FILTER (WHERE OwnerAddress IS NULL) AS m10,
  count(*) FILTER (WHERE Acreage IS NULL OR isnan(Acreage)) AS m11,
  count(*) FILTER (WHERE TaxDistrict IS NULL) AS m12,
  count(*) FILTER (WHERE LandValue IS NULL OR isnan(LandValue)) AS m13,
  count(*) FILTER (WHERE BuildingValue IS NULL OR isnan(BuildingValue)) AS m14,
  count(*) FILTER (WHERE TotalValue IS NULL OR isnan(TotalValue)) AS m15,
  count(*) FILTER (WHERE YearBuilt IS NULL) AS m16,
  count(*) FILTER (WHERE Bedrooms IS NULL) AS m17,
  count(*) FILTER (WHERE FullBath IS NULL) AS m18,
  count(*) FILTER (WHERE HalfBath IS NULL) AS m19
 FROM housing
), v AS (
 SELECT * FROM c, LATERAL (VALUES
  (1, 'UniqueID', m1),
  (2, 'ParcelID', m2),
  (3, 'LandUse', m3),
  (4, 'PropertyAddress', m4),
  (5, 'SaleDate', m5),
  (6, 'SalePrice', m6),
  (7, 'LegalReference', m7),
  (8, 'SoldAsVacant', m8),
  (9, 'OwnerName', m9),
  (10, 'OwnerAddress', m10),
  (11, 'Acreage', m11),
  (12, 'TaxDistrict', m12),
  (13, 'LandValue', m13),
  (14, 'BuildingValue', m14),
  (15, 'TotalValue', m15),
  (16, 'YearBuilt', m16),
  (17, 'Bedrooms', m17),
  (18, 'FullBath', m18),
  (19, 'HalfBath', m19)
 ) t(position, column_name, missing)
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CAST(round_even(CAST(100 AS DOUBLE) * missing / n, 0) AS INTEGER) AS pct_missing
FROM v
