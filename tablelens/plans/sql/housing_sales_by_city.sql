-- Sales, share, total and median price per city of the cleaned sales.
WITH f AS (
  SELECT h.* EXCLUDE (PropertyAddress),
         COALESCE(h.PropertyAddress,
                  (SELECT arg_min(b.PropertyAddress, b.UniqueID)
                   FROM housing b
                   WHERE lower(rtrim(b.ParcelID)) = lower(rtrim(h.ParcelID))
                     AND b.UniqueID <> h.UniqueID
                     AND b.PropertyAddress IS NOT NULL)) AS addr
  FROM housing h
), c AS (
  SELECT upper(trim(CASE WHEN strpos(addr, ',') > 0 THEN substr(addr, strpos(addr, ',') + 1) END)) AS city,
         SalePrice
  FROM (SELECT * FROM f
        QUALIFY row_number() OVER (
          PARTITION BY lower(rtrim(ParcelID)), lower(rtrim(addr)), SalePrice, CAST(SaleDate AS DATE), lower(rtrim(LegalReference))
          ORDER BY UniqueID) = 1)
), g AS (
  SELECT city, count(*) AS n_sales, sum(SalePrice) AS total_price,
         quantile_cont(SalePrice, 0.5) FILTER (WHERE NOT isnan(SalePrice)) AS median_price
  FROM c GROUP BY city
)
SELECT city, n_sales,
       CAST((2 * n_sales * 10000 + (SELECT sum(n_sales) FROM g)) // (2 * (SELECT sum(n_sales) FROM g)) AS DOUBLE) / 10000 AS share,
       total_price, median_price
FROM g ORDER BY n_sales DESC, city NULLS LAST
