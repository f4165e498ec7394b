-- The cleaned property-sales table.
WITH f AS (
  SELECT h.* EXCLUDE (PropertyAddress),
         COALESCE(h.PropertyAddress,
                  (SELECT arg_min(b.PropertyAddress, b.UniqueID)
                   FROM housing b
                   WHERE lower(rtrim(b.ParcelID)) = lower(rtrim(h.ParcelID))
                     AND b.UniqueID <> h.UniqueID
                     AND b.PropertyAddress IS NOT NULL)) AS PropertyAddress
  FROM housing h
)
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference,
       CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
            WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No'
            ELSE SoldAsVacant END AS SoldAsVacant,
       OwnerName, Acreage, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms,
       FullBath, HalfBath,
       CAST(SaleDate AS DATE) AS SaleDateConverted,
       CASE WHEN strpos(PropertyAddress, ',') > 0
            THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1) END AS PropertySplitAddress,
       CASE WHEN strpos(PropertyAddress, ',') > 0
            THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END AS PropertySplitCity,
       NULLIF(string_split(OwnerAddress, ',')[-3], '') AS OwnerSplitAddress,
       NULLIF(string_split(OwnerAddress, ',')[-2], '') AS OwnerSplitCity,
       NULLIF(string_split(OwnerAddress, ',')[-1], '') AS OwnerSplitState
FROM f
