-- Every (sale lacking its address, other sale of the same parcel) pair.
SELECT a.UniqueID AS a_UniqueID, a.ParcelID,
       b.UniqueID AS b_UniqueID, b.ParcelID AS b_ParcelID,
       b.PropertyAddress AS b_PropertyAddress,
       COALESCE(a.PropertyAddress, b.PropertyAddress) AS fill_value
FROM housing a
JOIN housing b
  ON lower(rtrim(a.ParcelID)) = lower(rtrim(b.ParcelID)) AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
