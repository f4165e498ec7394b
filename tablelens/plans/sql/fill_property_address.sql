-- Missing addresses taken from the parcel's lowest-id other sale with an address.
SELECT h.UniqueID, h.ParcelID,
       COALESCE(h.PropertyAddress,
                (SELECT arg_min(b.PropertyAddress, b.UniqueID)
                 FROM housing b
                 WHERE lower(rtrim(b.ParcelID)) = lower(rtrim(h.ParcelID))
                   AND b.UniqueID <> h.UniqueID
                   AND b.PropertyAddress IS NOT NULL)) AS PropertyAddress
FROM housing h
