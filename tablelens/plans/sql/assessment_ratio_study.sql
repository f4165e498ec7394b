-- How assessed values relate to sale prices in each tax district.
WITH filled AS (
  SELECT h.*, COALESCE(h.PropertyAddress,
                       (SELECT arg_min(b.PropertyAddress, b.UniqueID) FROM housing b
                        WHERE lower(rtrim(b.ParcelID)) = lower(rtrim(h.ParcelID)) AND b.PropertyAddress IS NOT NULL)) AS addr
  FROM housing h
), sale AS (
  SELECT * FROM filled
  QUALIFY row_number() OVER (
    PARTITION BY lower(rtrim(ParcelID)), lower(rtrim(addr)), SalePrice, CAST(SaleDate AS DATE), lower(rtrim(LegalReference))
    ORDER BY UniqueID) = 1
), rated AS (
  SELECT upper(trim(TaxDistrict)) AS tax_district, SalePrice, TotalValue, TotalValue / SalePrice AS ratio
  FROM sale
  WHERE SalePrice >= 1000 AND isfinite(SalePrice) AND TotalValue > 0 AND isfinite(TotalValue) AND TaxDistrict IS NOT NULL
), middle AS (
  SELECT tax_district, median(ratio) AS median_ratio FROM rated GROUP BY tax_district
)
SELECT tax_district, count(*) AS n_sales, any_value(median_ratio) AS median_ratio,
       100 * avg(abs(ratio - median_ratio)) / any_value(median_ratio) AS dispersion,
       avg(ratio) / (sum(TotalValue) / sum(SalePrice)) AS price_bias
FROM rated JOIN middle USING (tax_district) GROUP BY tax_district
