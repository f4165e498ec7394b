-- All but the lowest-id row of each sale, numbered within the sale.
WITH r AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY lower(rtrim(ParcelID)), lower(rtrim(PropertyAddress)), SalePrice,
                        SaleDate, lower(rtrim(LegalReference))
           ORDER BY UniqueID) AS INTEGER) AS row_num
  FROM housing
)
SELECT * FROM r WHERE row_num > 1 ORDER BY PropertyAddress
