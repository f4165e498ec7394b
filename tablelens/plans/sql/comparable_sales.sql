-- The five most similar sales of the year before each sale.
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
), input AS (
  SELECT UniqueID, SalePrice, CAST(SaleDate AS DATE) AS day, lower(trim(ParcelID)) AS parcel, lower(trim(LandUse)) AS use,
         lower(trim(CASE WHEN strpos(addr, ',') > 0 THEN substr(addr, strpos(addr, ',') + 1) END)) AS city,
         Acreage, YearBuilt, Bedrooms, FullBath
  FROM sale
  WHERE SalePrice >= 1000 AND isfinite(SalePrice) AND isfinite(Acreage)
    AND YearBuilt IS NOT NULL AND Bedrooms IS NOT NULL AND FullBath IS NOT NULL
), spread AS (
  SELECT stddev_pop(Acreage) AS a, stddev_pop(YearBuilt) AS y, stddev_pop(Bedrooms) AS b, stddev_pop(FullBath) AS f FROM input
), pair AS (
  SELECT s.UniqueID, c.UniqueID AS comparable_id, c.SalePrice AS comparable_price, c.day,
         round(COALESCE(abs(s.Acreage - c.Acreage) / nullif(a, 0), 0) + COALESCE(abs(s.YearBuilt - c.YearBuilt) / nullif(y, 0), 0)
               + COALESCE(abs(s.Bedrooms - c.Bedrooms) / nullif(b, 0), 0) + COALESCE(abs(s.FullBath - c.FullBath) / nullif(f, 0), 0), 6) AS distance
  FROM input s JOIN input c ON s.use = c.use AND s.city = c.city AND s.parcel <> c.parcel
    AND s.day - c.day BETWEEN 1 AND 365, spread
)
SELECT UniqueID, CAST(rank AS INTEGER) AS rank, comparable_id, comparable_price, distance
FROM (SELECT *, row_number() OVER (PARTITION BY UniqueID ORDER BY distance, day DESC, comparable_id) AS rank FROM pair)
WHERE rank <= 5
