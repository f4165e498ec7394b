-- Sales history per parcel of the cleaned, de-duplicated sales.
WITH f AS (
  SELECT h.* EXCLUDE (PropertyAddress),
         COALESCE(h.PropertyAddress,
                  (SELECT arg_min(b.PropertyAddress, b.UniqueID)
                   FROM housing b
                   WHERE lower(rtrim(b.ParcelID)) = lower(rtrim(h.ParcelID))
                     AND b.UniqueID <> h.UniqueID
                     AND b.PropertyAddress IS NOT NULL)) AS PropertyAddress
  FROM housing h
), d AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (
    PARTITION BY lower(rtrim(ParcelID)), lower(rtrim(PropertyAddress)), SalePrice, CAST(SaleDate AS DATE),
                 lower(rtrim(LegalReference))
    ORDER BY UniqueID) = 1
)

, o AS (
  SELECT ParcelID, UniqueID, SalePrice, CAST(SaleDate AS DATE) AS sale_day,
         row_number() OVER (PARTITION BY lower(rtrim(ParcelID)) ORDER BY CAST(SaleDate AS DATE), UniqueID) AS up,
         row_number() OVER (PARTITION BY lower(rtrim(ParcelID)) ORDER BY CAST(SaleDate AS DATE) DESC, UniqueID DESC) AS down
  FROM d WHERE ParcelID IS NOT NULL
)
SELECT min(ParcelID) AS ParcelID, count(*) AS n_sales,
       min(sale_day) AS first_sale_date, max(sale_day) AS last_sale_date,
       max(CASE WHEN up = 1 THEN SalePrice END) AS first_price,
       max(CASE WHEN down = 1 THEN SalePrice END) AS last_price,
       max(CASE WHEN down = 1 THEN SalePrice END) - max(CASE WHEN up = 1 THEN SalePrice END) AS price_change
FROM o GROUP BY lower(rtrim(ParcelID))
